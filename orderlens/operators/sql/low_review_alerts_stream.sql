-- final output of the low-review alert stream: every low review paired with each row of its order
SELECT r.review_id, CAST(date_diff('day', CAST(o.order_delivered_customer_date AS DATE), CAST(r.review_creation_date AS DATE)) AS INTEGER) AS return_processing_time
FROM order_reviews r JOIN shop_orders o ON r.order_id = o.order_id
WHERE r.review_score < 3
