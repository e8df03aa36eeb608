SELECT path, line_no, sound[1] AS invoice_ref, sound[2] AS account_ref,
       try_cast(sound[3] AS BIGINT) AS amount_cents, sound[4]::DATE AS booked_on, fault
FROM (SELECT *, CASE WHEN fault IS NULL THEN f END AS sound FROM seed_records) JOIN seed_files USING (path)
WHERE ends_with(path, '/billing.csv') AND status <> 'bad_header'
