SELECT o_custkey + 1 AS user_id, l_partkey + 1 AS item_id, max(CAST(ceil(l_quantity / 10) AS DOUBLE)) AS rating
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL AND l_quantity IS NOT NULL
GROUP BY 1, 2
