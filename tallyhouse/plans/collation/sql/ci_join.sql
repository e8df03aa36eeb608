SELECT invoice_id, line_no, a.account_id AS matched_account_id, payer_email, email
FROM live_lines
LEFT JOIN accounts a ON icu_sort_key(lower(payer_email), 'en') = icu_sort_key(lower(email), 'en')
