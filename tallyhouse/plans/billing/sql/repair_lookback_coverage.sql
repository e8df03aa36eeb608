WITH lags AS (
    SELECT *, received_at::DATE - booked_on AS lag, unnest([0, 1, 3, 7, 14, 28]) AS lookback_days FROM changes
)
SELECT lookback_days, count(change_id) AS changes, count(*) FILTER (lag > lookback_days) AS missed_changes,
       count(DISTINCT (invoice_id, line_no)) FILTER (lag > lookback_days) AS missed_lines,
       missed_changes / nullif(count(change_id), 0) AS missed_share
FROM (SELECT unnest([0, 1, 3, 7, 14, 28]) AS lookback_days) LEFT JOIN lags USING (lookback_days)
GROUP BY lookback_days
