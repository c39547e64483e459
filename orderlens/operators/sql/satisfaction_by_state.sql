-- mean review score per directory state over the raw fanned-out join
SELECT g.geolocation_state AS state, CAST(avg(r.review_score) AS DOUBLE) AS avg_review_score
FROM shop_orders o
JOIN shop_customers c ON o.customer_id = c.customer_id
JOIN geolocation g ON c.customer_zip_code_prefix = g.geolocation_zip_code_prefix
JOIN order_reviews r ON o.order_id = r.order_id
GROUP BY g.geolocation_state
ORDER BY avg_review_score DESC NULLS LAST, state
