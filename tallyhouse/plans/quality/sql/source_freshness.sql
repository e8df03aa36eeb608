WITH arrivals(source, happened, arrived) AS (
    SELECT 'crm_accounts', extracted_at, extracted_at FROM crm_accounts
    UNION ALL SELECT 'billing_changes', changed_at, received_at FROM billing_changes
    UNION ALL SELECT 'job_log', created_at, exported_at FROM job_log
), days AS (
    SELECT source, unnest(generate_series(coalesce(min(arrived), (SELECT min(arrived) FROM arrivals))::DATE,
                                          (SELECT max(arrived) FROM arrivals)::DATE, INTERVAL 1 DAY))::DATE AS arrived_on
    FROM (VALUES ('crm_accounts'), ('billing_changes'), ('job_log')) sources(source) LEFT JOIN arrivals USING (source)
    GROUP BY source
)
SELECT d.source, arrived_on, count(arrived) AS row_count,
       max((epoch_us(arrived) - epoch_us(happened)) // 1000) AS max_delay_ms
FROM days d LEFT JOIN arrivals a ON a.source = d.source AND a.arrived::DATE = d.arrived_on
GROUP BY ALL
