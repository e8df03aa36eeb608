SELECT template_id, variant, spec_id, name || '-' || variant || '.svg' AS file_name,
       template_id < max(template_id) OVER (PARTITION BY spec_id, file_name) AS overwritten
FROM (SELECT *, unnest((SELECT list(DISTINCT variant) FROM theme_tokens)) AS variant FROM asset_templates)
WHERE kind <> 'banner' OR variant = 'light'
