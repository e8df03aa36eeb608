WITH sources AS (
    FROM project_sources ANTI JOIN project_nodes USING (node_id)
), nodes AS (
    SELECT node_id, project, resource_type, table_name FROM project_nodes
    UNION ALL SELECT node_id, project, 'source', table_name FROM sources
), links AS (
    SELECT node_id AS child_id, parent_id, resource_type AS child_type
    FROM (SELECT node_id, unnest(depends_on) AS parent_id FROM project_nodes
          UNION SELECT unnest(used_by), node_id FROM sources)
    JOIN nodes USING (node_id)
    WHERE parent_id IN (SELECT node_id FROM nodes)
)
SELECT *, (SELECT count(*) FROM links WHERE child_id = n.node_id) AS parents,
       (SELECT count(*) FROM links WHERE parent_id = n.node_id) AS children,
       (SELECT count(*) FROM links WHERE parent_id = n.node_id AND child_type = 'test') AS tests,
       (SELECT count(*) FROM declared_columns c WHERE c.node_id = n.node_id)::INTEGER AS column_count
FROM nodes n
