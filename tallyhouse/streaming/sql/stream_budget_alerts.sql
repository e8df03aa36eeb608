WITH running AS (
    SELECT *, sum(bytes_billed) OVER (PARTITION BY project, job_date ORDER BY created_at, job_id) AS so_far,
           sum(bytes_billed) OVER (PARTITION BY project, job_date) AS whole_day
    FROM jobs WHERE project IS NOT NULL
)
SELECT project, job_date, job_id, created_at AS crossed_at, whole_day::BIGINT AS day_bytes
FROM running
WHERE so_far > 20000000000
QUALIFY row_number() OVER (PARTITION BY project, job_date ORDER BY created_at, job_id) = 1
