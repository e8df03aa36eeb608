WITH idle_ids AS (
    SELECT job_id FROM results
    WHERE status = 'success' AND rows_inserted = 0 AND rows_updated = 0 AND job_id IS NOT NULL
), judged AS (
    SELECT *, error_reason IS NOT NULL AS failed,
           error_reason IS NULL AND (job_id IN (FROM idle_ids) OR parent_job_id IN (FROM idle_ids)) AS idle
    FROM jobs
), summed AS (
    SELECT coalesce(project, '(unlabelled)') AS project, count(*) AS jobs,
           count(*) FILTER (failed) AS failed_jobs, count(*) FILTER (idle) AS idle_jobs,
           coalesce(sum(slot_ms), 0)::BIGINT AS total_slot_ms,
           coalesce(sum(slot_ms) FILTER (failed), 0)::BIGINT AS failed_slot_ms,
           coalesce(sum(slot_ms) FILTER (idle), 0)::BIGINT AS idle_slot_ms
    FROM judged GROUP BY ALL
)
SELECT *, (failed_slot_ms + idle_slot_ms) / nullif(total_slot_ms, 0) AS wasted_share FROM summed
