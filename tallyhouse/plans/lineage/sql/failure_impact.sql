WITH RECURSIVE blocks(run_id, failure, node_id, is_test, links) USING KEY (run_id, failure, node_id) AS (
    SELECT run_id, node_id, node_id, false, 0 FROM results WHERE status IN ('error', 'fail')
    UNION ALL
    SELECT DISTINCT b.run_id, b.failure, r.node_id, r.resource_type = 'test', b.links + 1
    FROM blocks b JOIN edges e ON e.parent_id = b.node_id
    JOIN results r ON r.run_id = b.run_id AND r.node_id = e.node_id AND r.status = 'skipped'
    ANTI JOIN recurring.blocks seen
        ON seen.run_id = b.run_id AND seen.failure = b.failure AND seen.node_id = r.node_id
)
SELECT run_id, failure AS node_id, count(*) - 1 AS blocked, count(*) FILTER (is_test) AS blocked_tests,
       max(links) AS depth
FROM blocks
GROUP BY run_id, failure
