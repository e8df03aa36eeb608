WITH means AS (
    SELECT node_id, count(*) FILTER (full_refresh) AS refreshes,
           avg(bytes_billed) FILTER (full_refresh) AS refresh_bytes,
           avg(bytes_billed) FILTER (full_refresh IS NOT TRUE) AS incremental_bytes
    FROM costed_results JOIN runs USING (run_id)
    WHERE status = 'success' AND env = 'prod' AND strategy IN ('merge', 'merge_when_changed', 'replace_partitions')
    GROUP BY node_id
), pending AS (
    SELECT node_id FROM declared_columns d JOIN built_columns b USING (node_id, name)
    WHERE d.collation_name IS DISTINCT FROM b.collation_name
)
SELECT node_id, node_id IN (FROM pending) AS awaits_refresh, coalesce(refreshes, 0) AS refreshes, refresh_bytes,
       incremental_bytes, refresh_bytes / nullif(incremental_bytes, 0) AS refresh_factor
FROM project_nodes LEFT JOIN means USING (node_id)
WHERE strategy IN ('merge', 'merge_when_changed', 'replace_partitions')
