SELECT min(email) AS email, count(*) AS accounts, count(DISTINCT email) AS spellings,
       min(account_id) AS first_account_id
FROM accounts a
WHERE a.email IS NOT NULL
GROUP BY icu_sort_key(lower(a.email), 'en')
HAVING count(*) > 1
