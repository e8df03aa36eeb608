WITH hours AS (
    SELECT *, unnest(generate_series(date_trunc('hour', started_at), ended_at, INTERVAL 1 HOUR)) AS hour
    FROM jobs WHERE ended_at >= started_at AND slot_ms IS NOT NULL
)
SELECT hour, coalesce(env, '(unlabelled)') AS env, count(*) AS jobs,
       sum(slot_ms * CASE WHEN ended_at = started_at THEN 1 ELSE
           (epoch_us(least(ended_at, hour + INTERVAL 1 HOUR)) - epoch_us(greatest(started_at, hour)))
           / (epoch_us(ended_at) - epoch_us(started_at)) END) AS slot_ms
FROM hours
WHERE hour < ended_at OR ended_at = started_at
GROUP BY ALL
