-- order rows per account
SELECT customer_id, count(order_id) AS total_orders FROM shop_orders GROUP BY customer_id
