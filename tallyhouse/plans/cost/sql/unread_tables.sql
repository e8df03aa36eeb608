WITH readings AS (
    SELECT unnest(referenced_tables) AS table_name, destination_table FROM jobs
    WHERE resource_type IS NULL OR resource_type NOT IN ('test', 'post_hook')
)
SELECT destination_table AS table_name, count(*) AS writes,
       coalesce(sum(bytes_billed), 0)::BIGINT AS bytes_billed, max(created_at) AS last_written_at
FROM jobs j
WHERE destination_table IS NOT NULL AND error_reason IS NULL AND NOT EXISTS (
    FROM readings r WHERE r.table_name = j.destination_table AND r.table_name IS DISTINCT FROM r.destination_table
)
GROUP BY ALL
