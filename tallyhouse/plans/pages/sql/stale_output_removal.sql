WITH expected AS (
    SELECT spec_id, name || '-light.svg' AS file_name FROM asset_templates
    UNION SELECT spec_id, name || '-dark.svg' FROM asset_templates WHERE kind <> 'banner'
), stale AS (
    SELECT DISTINCT spec_id, name || '-dark.svg' AS file_name FROM asset_templates WHERE kind = 'banner'
)
SELECT spec_id, file_name,
       CASE WHEN e.spec_id IS NOT NULL AND p.spec_id IS NOT NULL THEN 'rewrite'
            WHEN e.spec_id IS NOT NULL THEN 'create' WHEN s.spec_id IS NOT NULL THEN 'delete' ELSE 'keep'
       END AS action,
       CASE WHEN action = 'delete' THEN coalesce(size_bytes, 0) ELSE 0 END AS freed_bytes
FROM expected e FULL JOIN published_files p USING (spec_id, file_name) LEFT JOIN stale s USING (spec_id, file_name)
