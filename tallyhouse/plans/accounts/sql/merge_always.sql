SELECT account_id, state.*,
       (SELECT min(extracted_at) FROM deliveries d WHERE d.account_id = a.account_id) AS created_at,
       extracted_at AS updated_at
FROM accounts a
