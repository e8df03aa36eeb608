WITH RECURSIVE timed AS (
    SELECT run_id, node_id, greatest((epoch_us(ended_at) - epoch_us(started_at)) // 1000, 0) AS ms,
           count(*) OVER (PARTITION BY run_id) AS nodes
    FROM results
), chains(run_id, node_id, ms, steps) AS (
    SELECT run_id, node_id, ms, 1 FROM timed
    UNION ALL
    SELECT t.run_id, t.node_id, max(c.ms + t.ms), c.steps + 1
    FROM chains c JOIN edges e ON e.parent_id = c.node_id
    JOIN timed t ON t.run_id = c.run_id AND t.node_id = e.node_id
    WHERE c.steps <= t.nodes
    GROUP BY ALL
), longest AS (
    SELECT run_id, max(ms) AS heaviest, max(steps) AS steps FROM chains GROUP BY run_id
)
SELECT run_id, nodes, sum(ms)::BIGINT AS work_ms, CASE WHEN steps <= nodes THEN heaviest END AS critical_ms,
       CASE WHEN steps <= nodes THEN steps END AS depth
FROM timed JOIN longest USING (run_id)
GROUP BY ALL
