SELECT 'segment' AS column_name, segment AS value, count(*) AS row_count,
       lower(segment) IN ('enterprise', 'midmarket', 'small business', 'startup', 'public') AS case_only
FROM crm_accounts
WHERE segment NOT IN ('Enterprise', 'Midmarket', 'Small Business', 'Startup', 'Public')
GROUP BY segment
UNION ALL
SELECT 'status', status, count(*), lower(status) IN ('open', 'paid', 'refunded', 'void')
FROM billing_changes
WHERE status NOT IN ('open', 'paid', 'refunded', 'void')
GROUP BY status
