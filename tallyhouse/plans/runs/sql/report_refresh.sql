WITH entries AS (
    SELECT exported_at AS known_at, job_date AS report_date, 1 AS jobs, bytes_billed, slot_ms FROM jobs
    UNION ALL BY NAME SELECT started_at AS known_at, started_at::DATE AS report_date, 1 AS runs FROM runs
    UNION ALL BY NAME
    SELECT runs.started_at AS known_at, runs.started_at::DATE AS report_date, resource_type, status,
           coalesce(rows_inserted, 0) + coalesce(rows_updated, 0) AS rows_written
    FROM results JOIN runs USING (run_id)
)
SELECT refresh, report_date, count(jobs) AS jobs, coalesce(sum(bytes_billed), 0)::BIGINT AS bytes_billed,
       coalesce(sum(slot_ms), 0)::BIGINT AS slot_ms, count(runs) AS runs,
       coalesce(sum(rows_written), 0)::BIGINT AS rows_written, count(*) FILTER (resource_type = 'test') AS checks,
       count(*) FILTER (resource_type = 'test' AND status = 'fail') AS failed_checks
FROM (SELECT 1 AS refresh, * FROM entries WHERE known_at < TIMESTAMP '2025-03-27' UNION ALL SELECT 2, * FROM entries)
GROUP BY ALL
