-- The counts behind the base quality rules.
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
duplicates AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc_id
),
windows AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
),
twins AS (FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS covered FROM twins)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    coalesce(duplicates.n, 0) AS n_dup_lines,
    coalesce(repeats.n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN duplicates USING (doc_id) LEFT JOIN repeats USING (doc_id)
