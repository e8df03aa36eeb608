WITH weekly AS (
    SELECT date_trunc('week', created_at)::DATE AS week, project, model_name,
           coalesce(sum(bytes_billed), 0)::BIGINT AS bytes_billed
    FROM jobs
    WHERE resource_type IN ('model', 'post_hook') AND project IS NOT NULL AND model_name IS NOT NULL
    GROUP BY ALL
)
SELECT w.week,
       (row_number() OVER (PARTITION BY w.week ORDER BY w.bytes_billed DESC, w.project, w.model_name))::INT AS place,
       w.project, w.model_name, w.bytes_billed,
       w.bytes_billed / nullif(sum(w.bytes_billed) OVER (PARTITION BY w.week), 0) AS week_share,
       p.bytes_billed AS previous_bytes
FROM weekly w LEFT JOIN weekly p ON p.week = w.week - 7 AND p.project = w.project AND p.model_name = w.model_name
QUALIFY place <= 20
