WITH moments AS (
    SELECT as_of, max(night) AS night
    FROM (SELECT unnest(['2025-03-10 00:00', '2025-03-20 12:00', '2025-03-30 02:00'])::TIMESTAMP AS as_of)
    JOIN nights ON extracted_at <= as_of
    GROUP BY as_of
), series AS (
    SELECT *, night - row_number() OVER (PARTITION BY account_id, city, segment ORDER BY night) AS stretch
    FROM deliveries
), dated AS (
    SELECT *, min(extracted_at) OVER (PARTITION BY account_id, city, segment, stretch) AS valid_from FROM series
)
SELECT as_of, account_id, city, segment, valid_from FROM moments JOIN dated USING (night)
