SELECT node_id, name AS column_name,
       CASE WHEN b.name IS NULL THEN 'missing' WHEN d.name IS NULL THEN 'extra'
            WHEN translate(d.data_type, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                 IS DISTINCT FROM
                 translate(b.data_type, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                THEN 'wrong_type'
            WHEN d.collation_name IS DISTINCT FROM b.collation_name THEN 'wrong_collation'
       END AS fault,
       d.data_type AS declared_type, b.data_type AS built_type
FROM declared_columns d FULL JOIN built_columns b USING (node_id, name)
WHERE fault IS NOT NULL AND node_id IN (SELECT node_id FROM project_nodes WHERE contract_enforced)
