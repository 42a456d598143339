SELECT o_orderkey, c_custkey, c_name, c_mktsegment, o_orderdate::DATE AS order_date, o_totalprice
FROM orders JOIN customer ON o_custkey = c_custkey
ORDER BY o_totalprice DESC NULLS LAST, o_orderkey
