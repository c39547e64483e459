-- per person: order lines, total and mean line price
SELECT c.customer_unique_id, count(*) AS total_orders, CAST(sum(i.price) AS DOUBLE) AS total_spent,
       CAST(sum(i.price) AS DOUBLE) / count(*) AS avg_order_value
FROM shop_customers c
JOIN shop_orders o ON c.customer_id = o.customer_id
JOIN order_items i ON o.order_id = i.order_id
GROUP BY c.customer_unique_id
ORDER BY total_orders DESC, c.customer_unique_id
