WITH words AS (
    SELECT doc_id, regexp_extract_all(text, '[^\t-\r\x1c-\x1f\x85\p{Z}]+') AS words FROM documents
), wrapped AS (
    SELECT doc_id, string_split(list_reduce(words, lambda done, word:
               done || CASE WHEN length(split_part(right(done, 105), chr(10), -1)) + 1 + length(word) <= 104
                            THEN ' ' ELSE chr(10) END || word), chr(10)) AS lines
    FROM words WHERE len(words) > 0
)
SELECT doc_id, (generate_subscripts(lines, 1) - 1)::INT AS line_no, unnest(lines) AS line FROM wrapped
