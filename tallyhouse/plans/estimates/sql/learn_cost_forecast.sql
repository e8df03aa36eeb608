WITH history AS (
    SELECT min(job_date) AS first_day, max(job_date) AS last_day FROM jobs
), days AS (
    SELECT project, unnest(generate_series((SELECT first_day - last_day FROM history), 0)) AS x
    FROM (SELECT DISTINCT project FROM jobs WHERE project IS NOT NULL)
), series AS (
    SELECT project, x, coalesce(sum(bytes_billed), 0) AS y
    FROM days LEFT JOIN (SELECT *, job_date - (SELECT last_day FROM history) AS x FROM jobs) USING (project, x)
    GROUP BY ALL
), sums AS (
    SELECT project, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx, sum(x * y) AS sxy
    FROM series GROUP BY project
)
SELECT project, (SELECT last_day FROM history) + ahead::INT AS forecast_date,
       greatest(CASE WHEN n = 1 THEN sy
                     ELSE (sy * sxx - sx * sxy + ahead * (n * sxy - sx * sy)) / (n * sxx - sx * sx)
                END, 0)::DOUBLE AS forecast_bytes
FROM (SELECT *, unnest(range(1, 8)) AS ahead FROM sums)
