WITH written AS (
    SELECT destination_table AS table_name, coalesce(sum(bytes_billed), 0) AS bytes
    FROM jobs WHERE error_reason IS NULL GROUP BY ALL
), table_reads AS (
    SELECT job_id, principal, table_name, count(*) OVER (PARTITION BY table_name) AS all_reads
    FROM (SELECT *, unnest(list_distinct(referenced_tables)) AS table_name FROM jobs)
    WHERE table_name IS DISTINCT FROM destination_table AND coalesce(resource_type, '') NOT IN ('test', 'post_hook')
)
SELECT principal, count(DISTINCT table_name) AS "tables", count(*) AS reads, sum(bytes / all_reads) AS charged_bytes
FROM table_reads JOIN written USING (table_name)
GROUP BY principal
