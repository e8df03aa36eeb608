WITH stored AS (
    SELECT booked_on, account_id, count(*) AS lines, coalesce(sum(amount_cents), 0)::BIGINT AS amount_cents
    FROM lines_at_last_build GROUP BY ALL
), recomputed AS (
    SELECT booked_on, account_id, count(*) AS lines, coalesce(sum(amount_cents), 0)::BIGINT AS amount_cents
    FROM live_lines WHERE booked_on >= DATE '2025-03-20' GROUP BY ALL
)
SELECT *, false AS repaired FROM stored WHERE booked_on < DATE '2025-03-20'
UNION ALL SELECT *, false FROM (FROM recomputed INTERSECT FROM stored)
UNION ALL SELECT *, true FROM (FROM recomputed EXCEPT FROM stored)
