WITH RECURSIVE downstream(model_id, node_id) AS (
    SELECT node_id, node_id FROM project_nodes WHERE resource_type = 'model'
    UNION SELECT model_id, e.node_id FROM downstream d JOIN edges e ON e.parent_id = d.node_id
)
SELECT node_id, project, contract_enforced IS TRUE AS has_contract,
       (SELECT count(*) - 1 FROM downstream WHERE model_id = m.node_id) AS dependents
FROM project_nodes m
WHERE resource_type = 'model'
  AND node_id NOT IN (SELECT parent_id FROM edges JOIN project_nodes USING (node_id) WHERE resource_type = 'test')
