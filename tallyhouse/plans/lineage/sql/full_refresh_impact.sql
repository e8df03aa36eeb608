WITH RECURSIVE below(pending_node_id, node_id, distance) USING KEY (pending_node_id, node_id) AS (
    SELECT DISTINCT node_id, node_id, 0
    FROM declared_columns d JOIN built_columns b USING (node_id, name)
    WHERE d.collation_name IS DISTINCT FROM b.collation_name
    UNION ALL
    SELECT DISTINCT b.pending_node_id, e.node_id, b.distance + 1
    FROM below b JOIN edges e ON e.parent_id = b.node_id
    ANTI JOIN recurring.below seen ON seen.pending_node_id = b.pending_node_id AND seen.node_id = e.node_id
)
SELECT pending_node_id, node_id, resource_type, distance FROM below JOIN project_nodes USING (node_id)
