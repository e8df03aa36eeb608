SELECT path, status, count(line_no) AS records,
       CASE WHEN status = 'loaded' THEN records ELSE 0 END AS rows_loaded
FROM seed_files LEFT JOIN seed_records USING (path)
GROUP BY path, status
