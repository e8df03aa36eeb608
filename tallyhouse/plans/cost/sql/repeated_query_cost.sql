WITH repeated AS (
    SELECT *, row_number() OVER (PARTITION BY query_text, job_date ORDER BY created_at, job_id) > 1 AS again
    FROM jobs
    WHERE statement_type = 'SELECT' AND query_text IS NOT NULL AND error_reason IS NULL AND cache_hit IS NOT TRUE
    QUALIFY count(*) OVER (PARTITION BY query_text, job_date) > 1
)
SELECT first(job_id ORDER BY created_at, job_id) AS first_job_id, count(DISTINCT job_date) AS days,
       count(*) FILTER (again) AS repeats, coalesce(sum(bytes_billed) FILTER (again), 0)::BIGINT AS repeat_bytes
FROM repeated
GROUP BY query_text
