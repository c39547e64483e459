-- mean return processing time of reviews scoring below 3
SELECT CAST(avg(CAST(date_diff('day', CAST(o.order_delivered_customer_date AS DATE), CAST(r.review_creation_date AS DATE)) AS INTEGER)) AS DOUBLE) AS avg_return_processing_time
FROM order_reviews r JOIN shop_orders o ON r.order_id = o.order_id
WHERE r.review_score < 3
