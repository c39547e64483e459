-- late lines and their distinct orders per product category
SELECT p.product_category_name, count(*) AS late_lines, count(DISTINCT i.order_id) AS late_orders
FROM order_items i
JOIN shop_orders o ON i.order_id = o.order_id
JOIN products p ON i.product_id = p.product_id
WHERE i.shipping_limit_date < o.order_delivered_carrier_date
GROUP BY p.product_category_name
