WITH wraps AS (
    SELECT job_id, bytes_billed, slot_ms, referenced_tables,
           unnest(regexp_extract_all(
               query_text, '\b(?i:upper|lower)[[:space:]]*\([[:space:]]*(\w+(?:\.\w+)*)[[:space:]]*\)', 1
           )) AS name
    FROM jobs
), pairs AS (
    SELECT DISTINCT job_id, bytes_billed, slot_ms, unnest(referenced_tables) AS table_name,
           lower(string_split(name, '.')[-1]) AS column_name
    FROM wraps
)
SELECT table_name, column_name, count(*) AS jobs, coalesce(sum(bytes_billed), 0)::BIGINT AS bytes_billed,
       coalesce(sum(slot_ms), 0)::BIGINT AS slot_ms
FROM pairs
WHERE table_name IS NOT NULL
GROUP BY ALL
