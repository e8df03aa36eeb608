WITH tested AS (
    SELECT DISTINCT e.parent_id, j.job_id, j.bytes_billed
    FROM edges e JOIN project_nodes t USING (node_id) JOIN jobs j USING (project, model_name, resource_type)
    WHERE t.resource_type = 'test'
), measured AS (
    SELECT node_id,
           coalesce(sum(bytes_billed) FILTER (j.resource_type = 'model'), 0)::BIGINT AS build_bytes,
           coalesce(sum(bytes_billed) FILTER (j.resource_type = 'post_hook'), 0)::BIGINT AS hook_bytes,
           (SELECT coalesce(sum(bytes_billed), 0)::BIGINT FROM tested WHERE parent_id = node_id) AS test_bytes
    FROM project_nodes n LEFT JOIN jobs j USING (project, model_name)
    WHERE n.resource_type = 'model'
    GROUP BY node_id
)
SELECT *, build_bytes + hook_bytes + test_bytes AS total_bytes FROM measured
