WITH RECURSIVE own AS (
    SELECT node_id, coalesce(sum(bytes_billed), 0)::BIGINT AS own_bytes
    FROM project_nodes LEFT JOIN jobs USING (project, resource_type, model_name)
    GROUP BY node_id
), above(node_id, ancestor) AS (
    FROM edges UNION SELECT a.node_id, e.parent_id FROM above a JOIN edges e ON e.node_id = a.ancestor
)
SELECT n.node_id, n.own_bytes, count(a.ancestor) AS ancestors,
       coalesce(sum(u.own_bytes), 0)::BIGINT AS upstream_bytes
FROM own n
LEFT JOIN above a ON a.node_id = n.node_id AND a.ancestor <> n.node_id
LEFT JOIN own u ON u.node_id = a.ancestor
GROUP BY ALL
