-- mean review score per person over the reviews of their orders
WITH age AS (SELECT DISTINCT c.customer_unique_id, o.order_id, o.order_purchase_timestamp
             FROM shop_customers c JOIN shop_orders o ON c.customer_id = o.customer_id)
SELECT a.customer_unique_id, CAST(avg(r.review_score) AS DOUBLE) AS avg_review_score
FROM age a JOIN order_reviews r ON a.order_id = r.order_id
GROUP BY a.customer_unique_id
