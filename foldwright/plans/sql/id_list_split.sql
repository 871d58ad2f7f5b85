SELECT 'orders' AS table_name, o_orderkey AS row_id,
    EXISTS (SELECT 1 FROM lineitem WHERE l_orderkey = o_orderkey AND l_returnflag = 'R') AS kept
FROM orders
UNION ALL
SELECT 'customer', c_custkey, EXISTS (SELECT 1 FROM events WHERE user_id = c_custkey)
FROM customer
