WITH sections AS (
    SELECT spec_id, unnest(['hero', 'cta', 'banners', 'casts', 'strips']) AS section,
           unnest([[spec -> '$.hero'], [spec -> '$.cta'], spec -> '$.banners[*]', spec -> '$.casts[*]',
                   spec -> '$.strips[*]']) AS members,
           unnest([['title'], ['label'], ['name', 'eyebrow', 'title'], ['name', 'command'], ['name']]) AS required
    FROM spec_json
), items AS (
    SELECT * FROM (
        SELECT spec_id, section, (generate_subscripts(members, 1) - 1)::INT AS position, unnest(members) AS item,
               required, ['primary', 'good', 'warn', 'bad', 'violet', 'cyan'] AS accents
        FROM sections
    )
    WHERE json_type(item) = 'OBJECT'
)
SELECT spec_id, 'spec' AS section, 0 AS position, CASE WHEN spec IS NULL THEN 'unreadable' ELSE 'empty' END AS fault
FROM spec_json ANTI JOIN items USING (spec_id)
UNION
SELECT spec_id, section, position, 'missing_' || field FROM (SELECT *, unnest(required) AS field FROM items)
WHERE (item ->> field) IS NULL
UNION
SELECT spec_id, section, position, 'bad_accent'
FROM (SELECT *, unnest(CASE WHEN section = 'strips' THEN item ->> '$.cards[*].colour'
                            ELSE [item ->> '$.accent'] END) AS accent FROM items)
WHERE NOT list_contains(accents, accent)
UNION
SELECT spec_id, section, position, 'card_count' FROM items
WHERE section = 'strips' AND len(item -> '$.cards[*]') NOT IN (2, 3)
UNION
SELECT spec_id, section, position, 'no_lines' FROM items WHERE section = 'casts' AND len(item -> '$.lines[*]') = 0
UNION
SELECT spec_id, section, position, 'bad_role' FROM (SELECT *, unnest(item ->> '$.lines[*].c') AS role FROM items)
WHERE section = 'casts' AND NOT list_contains(accents || ['text', 'muted', 'faint'], role)
