SELECT account_id, account_name,
       row_number() OVER (ORDER BY icu_sort_key(lower(account_name), 'en') NULLS FIRST, account_id) AS position
FROM accounts
