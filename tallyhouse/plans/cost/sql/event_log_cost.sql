WITH parsed AS (
    SELECT log_file, line_no, try_cast(line AS JSON) AS e FROM event_log_lines
    WHERE NOT ends_with(log_file, '.inprogress')
), starts AS (
    SELECT log_file, try_cast(e ->> 'Job ID' AS BIGINT) AS job, e -> 'Properties' AS properties,
           try_cast(e -> 'Stage IDs' AS BIGINT[]) AS stages
    FROM parsed
    WHERE (e ->> 'Event') = 'SparkListenerJobStart' AND job IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY log_file, job)
), task_ends AS (
    SELECT log_file, e -> 'Task Metrics' AS m,
           (SELECT min(job) FROM starts s
            WHERE s.log_file = p.log_file AND list_contains(stages, try_cast(e ->> 'Stage ID' AS BIGINT))) AS job
    FROM parsed p
    WHERE (e ->> 'Event') = 'SparkListenerTaskEnd'
), items AS (
    SELECT properties, true AS is_job, NULL::JSON AS m FROM starts
    UNION ALL SELECT properties, false, m FROM task_ends LEFT JOIN starts USING (log_file, job)
)
SELECT coalesce(properties ->> '$."cost.project"', '(unlabelled)') AS project,
       coalesce(properties ->> '$."cost.resource_type"', '(unlabelled)') AS resource_type,
       coalesce(properties ->> '$."cost.model_name"', '(unlabelled)') AS model_name,
       count(*) FILTER (is_job) AS jobs, count(*) FILTER (NOT is_job) AS tasks,
       coalesce(sum((m ->> 'Executor CPU Time')::BIGINT), 0)::BIGINT AS cpu_ns,
       coalesce(sum((m ->> 'Executor Run Time')::BIGINT), 0)::BIGINT AS run_ms,
       coalesce(sum((m ->> '/Input Metrics/Bytes Read')::BIGINT), 0)::BIGINT AS bytes_read,
       coalesce(sum((m ->> '/Output Metrics/Bytes Written')::BIGINT), 0)::BIGINT AS bytes_written,
       coalesce(sum((m ->> '/Shuffle Write Metrics/Shuffle Bytes Written')::BIGINT), 0)::BIGINT AS shuffle_bytes,
       coalesce(sum((m ->> 'Disk Bytes Spilled')::BIGINT), 0)::BIGINT AS spilled_bytes
FROM items
GROUP BY ALL
