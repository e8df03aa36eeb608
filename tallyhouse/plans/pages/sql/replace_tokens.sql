WITH variants AS (
    SELECT variant, list(['__' || upper(token) || '__', value] ORDER BY ordinal, token) AS tokens
    FROM theme_tokens GROUP BY variant
)
SELECT template_id, v.variant,
       list_reduce(v.tokens, lambda done, t: [replace(done[1], t[1], t[2])], [template])[1] AS painted
FROM (SELECT *, unnest((SELECT list(variants) FROM variants)) AS v FROM asset_templates)
