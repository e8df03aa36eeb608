SELECT booked_on, lower(a.segment) AS segment, count(*) AS lines, count(DISTINCT l.account_id) AS accounts,
       coalesce(sum(amount_cents), 0)::BIGINT AS amount_cents
FROM live_lines l LEFT JOIN accounts a ON a.account_id = l.account_id
GROUP BY ALL
