-- exact line revenue per person and product category, any status
SELECT c.customer_unique_id, p.product_category_name, CAST(sum(i.price) AS DOUBLE) AS total_revenue
FROM order_items i
JOIN shop_orders o ON i.order_id = o.order_id
JOIN products p ON i.product_id = p.product_id
JOIN shop_customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_unique_id, p.product_category_name
ORDER BY total_revenue DESC, c.customer_unique_id, p.product_category_name NULLS FIRST
