WITH words AS (
    SELECT doc_id, regexp_extract_all(text, '[^\t-\r\x1c-\x1f\x85\p{Z}]+') AS words FROM documents
), wrapped AS (
    SELECT doc_id, list_reduce(words, lambda done, word:
               done || CASE WHEN length(split_part(right(done, 37), chr(10), -1)) + 1 + length(word) <= 36
                            THEN ' ' ELSE chr(10) END || word) AS plain
    FROM words WHERE len(words) > 0
)
SELECT doc_id, coalesce(replace(replace(replace(plain, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '') AS body,
       coalesce(len(string_split(plain, chr(10))), 0)::INT AS lines,
       coalesce(list_max(list_transform(string_split(plain, chr(10)), lambda l: length(l))), 0)::INT AS longest
FROM documents LEFT JOIN wrapped USING (doc_id)
