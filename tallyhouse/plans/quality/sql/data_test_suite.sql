SELECT check_name, failures::BIGINT AS failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (VALUES
    ('crm_account_not_null', (SELECT count(*) FROM crm_accounts WHERE account_id IS NULL)),
    ('crm_account_unique', (SELECT count(*) FROM (
        SELECT 1 FROM crm_accounts GROUP BY extracted_at, account_id HAVING count(account_id) > 1))),
    ('crm_not_empty', (SELECT (count(*) = 0)::INT FROM crm_accounts)),
    ('billing_amount_not_null', (SELECT count(*) FROM billing_changes WHERE amount_cents IS NULL)),
    ('billing_date_not_null', (SELECT count(*) FROM billing_changes WHERE booked_on IS NULL)),
    ('billing_change_unique', (SELECT count(*) FROM (
        SELECT 1 FROM billing_changes GROUP BY change_id HAVING count(*) > 1))),
    ('billing_status_accepted', (
        SELECT count(*) FROM billing_changes WHERE status NOT IN ('open', 'paid', 'refunded', 'void'))),
    ('billing_account_known', (
        SELECT count(account_id) FROM billing_changes ANTI JOIN crm_accounts USING (account_id)))
) AS counted(check_name, failures)
