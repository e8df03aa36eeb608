WITH contacts AS (
    SELECT *, icu_sort_key(lower(email), 'en') AS address, struct_pack(email, account_id, segment) AS contact
    FROM extract_rows
    WHERE email IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY address, extracted_at)
), writes AS (
    SELECT * FROM contacts
    QUALIFY contact IS DISTINCT FROM lag(contact) OVER (PARTITION BY address ORDER BY extracted_at)
)
SELECT email, account_id, segment, extracted_at AS updated_at
FROM writes
QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY address)
