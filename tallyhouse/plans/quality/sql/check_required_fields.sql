SELECT * FROM (
    SELECT row_id,
           unnest([
               CASE WHEN account_id IS NULL THEN 'account_id' END,
               CASE WHEN account_name IS NULL THEN 'account_name' END,
               CASE WHEN email IS NULL THEN 'email' END,
               CASE WHEN segment IS NULL THEN 'segment' END
           ]) AS column_name,
           extracted_at, account_id
    FROM extract_rows
)
WHERE column_name IS NOT NULL
