WITH loaded AS (
    SELECT * FROM seed_records JOIN seed_files USING (path) WHERE status = 'loaded' AND f[1] IS NOT NULL
), crm AS (
    SELECT icu_sort_key(lower(f[1]), 'en') AS account, f[3] AS segment
    FROM loaded WHERE ends_with(path, '/crm.csv')
    QUALIFY row_number() OVER (PARTITION BY account ORDER BY path DESC, line_no DESC) = 1
), billing AS (
    SELECT icu_sort_key(lower(f[2]), 'en') AS account, try_cast(f[3] AS BIGINT) AS amount,
           try_cast(f[4] AS DATE) AS booked_on
    FROM loaded WHERE ends_with(path, '/billing.csv')
    QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY path DESC, line_no DESC) = 1
)
SELECT segment, booked_on, count(*) AS invoices, coalesce(sum(amount), 0)::BIGINT AS amount_cents
FROM billing LEFT JOIN crm USING (account)
GROUP BY ALL
