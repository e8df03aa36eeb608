WITH both_facts AS (
    SELECT booked_on, account_id,
           nullif(count(*) FILTER (NOT is_true), 0) AS stored_lines,
           (sum(coalesce(amount_cents, 0)) FILTER (NOT is_true))::BIGINT AS stored_cents,
           nullif(count(*) FILTER (is_true), 0) AS true_lines,
           (sum(coalesce(amount_cents, 0)) FILTER (is_true))::BIGINT AS true_cents
    FROM (SELECT *, false AS is_true FROM lines_at_last_build UNION ALL SELECT *, true FROM live_lines)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN stored_lines IS NULL THEN 'missing' WHEN true_lines IS NULL THEN 'extra'
            WHEN stored_lines <> true_lines OR stored_cents <> true_cents THEN 'stale' ELSE 'ok'
       END AS state,
       booked_on >= DATE '2025-03-20' AS in_window
FROM both_facts
