-- per account, order rows purchased since midnight 180 days before today
SELECT customer_id, count(*) AS frequency
FROM shop_orders
WHERE order_purchase_timestamp >= CAST(current_date - INTERVAL 180 DAY AS TIMESTAMP)
GROUP BY customer_id
