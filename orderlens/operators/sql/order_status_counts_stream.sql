-- final counts of the order status stream: distinct orders per status
SELECT order_status, count(DISTINCT order_id) AS order_count FROM shop_orders GROUP BY order_status
