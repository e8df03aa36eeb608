WITH entries AS (
    SELECT spec_id, 'file' AS origin, unnest(file_facts) AS e, generate_subscripts(file_facts, 1) AS n
    FROM page_specs UNION ALL
    SELECT spec_id, 'inline', unnest(inline_facts), generate_subscripts(inline_facts, 1) FROM page_specs
)
SELECT spec_id, e.key AS fact_key, e.value, origin,
       (count(*) OVER (PARTITION BY spec_id, e.key) - 1)::INT AS overridden
FROM entries
WHERE e.key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY spec_id, e.key ORDER BY origin = 'inline' DESC, n DESC) = 1
