SELECT row_id, city,
       upper(replace(city, 'ß', 'ss')) IN ('VÉLMONDE', 'GROSSHALLIN', 'ТОРМЕЛИН') AS by_upper,
       icu_sort_key(lower(city), 'en') IN (
           icu_sort_key('vélmonde', 'en'), icu_sort_key('großhallin', 'en'), icu_sort_key('тормелин', 'en')
       ) AS by_collation
FROM extract_rows
WHERE by_upper OR by_collation
