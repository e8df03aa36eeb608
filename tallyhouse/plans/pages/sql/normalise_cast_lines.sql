WITH casts AS (
    SELECT spec_id, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS cast_no
    FROM (SELECT spec_id, spec -> '$.casts[*]' AS items FROM spec_json)
), lines AS (
    SELECT spec_id, cast_no, unnest(items) AS line, generate_subscripts(items, 1) - 1 AS line_no
    FROM (SELECT *, item -> '$.lines[*]' AS items FROM casts)
)
SELECT spec_id, cast_no::INT AS cast_no, line_no::INT AS line_no,
       CASE WHEN json_type(line) = 'VARCHAR' THEN line ->> '$'
            WHEN json_type(line, '$.t') = 'VARCHAR' THEN line ->> '$.t' ELSE '' END AS text,
       CASE WHEN json_type(line, '$.c') = 'VARCHAR' THEN line ->> '$.c' ELSE 'muted' END AS role,
       (line -> '$.bold')::VARCHAR IS NOT DISTINCT FROM 'true' AS bold,
       role IN ('text', 'muted', 'faint', 'good', 'warn', 'bad', 'primary', 'violet', 'cyan') AS role_known
FROM lines
WHERE json_type(line) IN ('VARCHAR', 'OBJECT')
