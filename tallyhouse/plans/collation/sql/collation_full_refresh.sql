SELECT 'initial' AS phase, false AS ignores_case, count(*) AS row_count,
       count(*) FILTER (city = 'vélmonde') AS matches
FROM extract_rows WHERE extracted_at < (SELECT max(extracted_at) FROM nights)
UNION ALL
SELECT 'incremental', false, count(*), count(*) FILTER (city = 'vélmonde') FROM extract_rows
UNION ALL
SELECT 'full_refresh', true, count(*),
       count(*) FILTER (icu_sort_key(lower(city), 'en') = icu_sort_key('vélmonde', 'en'))
FROM extract_rows
