SELECT o_custkey, count(*) AS sales_cnt, sum(o_totalprice) AS total_due FROM orders GROUP BY 1 HAVING total_due > 10000
