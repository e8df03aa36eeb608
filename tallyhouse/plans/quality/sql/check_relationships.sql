SELECT relation, missing_id, count(*) AS row_count
FROM (
    SELECT 'billing_account' AS relation, account_id AS missing_id
    FROM billing_changes ANTI JOIN crm_accounts USING (account_id)
    UNION ALL SELECT 'result_job', job_id FROM run_results ANTI JOIN job_log USING (job_id)
    UNION ALL SELECT 'job_parent', j.parent_job_id FROM job_log j ANTI JOIN job_log p ON p.job_id = j.parent_job_id
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
