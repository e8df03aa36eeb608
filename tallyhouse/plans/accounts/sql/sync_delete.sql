SELECT account_id, segment, extracted_at AS last_extracted_at,
       CASE WHEN night = (SELECT max(night) FROM nights) THEN 'keep'
            WHEN icu_sort_key(lower(segment), 'en') = icu_sort_key('enterprise', 'en') THEN 'protected'
            ELSE 'delete'
       END AS action
FROM accounts
