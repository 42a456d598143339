SELECT (row_number() OVER (ORDER BY o_totalprice DESC, o_orderkey))::INT AS place, o_orderkey, o_custkey, o_totalprice
FROM orders
WHERE o_totalprice > 10000
QUALIFY place <= 5
