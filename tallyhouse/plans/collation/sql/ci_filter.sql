SELECT row_id, account_id, city
FROM extract_rows
WHERE icu_sort_key(lower(city), 'en')
      IN (SELECT icu_sort_key(unnest(['vélmonde', 'großhallin', 'тормелин']), 'en'))
