-- total payments per person
SELECT c.customer_unique_id, CAST(sum(pay.payment_value) AS DOUBLE) AS lifetime_value
FROM order_payments pay
JOIN shop_orders o ON pay.order_id = o.order_id
JOIN shop_customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_unique_id
ORDER BY lifetime_value DESC, c.customer_unique_id
