WITH defaults AS (
    SELECT spec_id, t.variant, t.token, t.value
    FROM (SELECT spec_id, unnest((SELECT list(theme_tokens) FROM theme_tokens)) AS t FROM page_specs)
), own AS (
    SELECT spec_id, variant, token, arg_max(value, n) AS value
    FROM palette_entries SEMI JOIN theme_tokens USING (variant)
    GROUP BY ALL
)
SELECT spec_id, variant, token, coalesce(o.value, d.value) AS value,
       CASE WHEN o.value IS NULL THEN 'default' WHEN d.value IS NULL THEN 'added' ELSE 'override' END AS origin
FROM defaults d FULL JOIN own o USING (spec_id, variant, token)
