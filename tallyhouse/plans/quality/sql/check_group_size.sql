SELECT o_orderkey, count(l_orderkey) AS members, CASE WHEN members < 1 THEN 'too_few' ELSE 'too_many' END AS fault
FROM orders LEFT JOIN lineitem ON l_orderkey = o_orderkey
GROUP BY o_orderkey
HAVING members NOT BETWEEN 1 AND 7
