-- line count and revenue per English category name
SELECT t.product_category_name_english, count(*) AS line_count,
       CAST(sum(i.price) AS DOUBLE) AS total_revenue
FROM order_items i
JOIN shop_orders o ON i.order_id = o.order_id
JOIN products p ON i.product_id = p.product_id
LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
GROUP BY t.product_category_name_english
