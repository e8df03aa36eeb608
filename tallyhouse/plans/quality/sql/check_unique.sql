SELECT l_orderkey, l_linenumber, count(*) AS occurrences, count(DISTINCT l) AS versions
FROM lineitem l
WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
