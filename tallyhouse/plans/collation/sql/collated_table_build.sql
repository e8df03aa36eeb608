SELECT 'account_name' AS column_name, false AS ignores_case,
       count(DISTINCT account_name) AS distinct_values, count(DISTINCT account_name) AS spellings
FROM crm_accounts UNION ALL
SELECT 'email', true, count(DISTINCT icu_sort_key(lower(email), 'en')), count(DISTINCT email)
FROM crm_accounts UNION ALL
SELECT 'city', true, count(DISTINCT icu_sort_key(lower(city), 'en')), count(DISTINCT city)
FROM crm_accounts UNION ALL
SELECT 'segment', true, count(DISTINCT icu_sort_key(lower(segment), 'en')), count(DISTINCT segment)
FROM crm_accounts
