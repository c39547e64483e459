-- waiting time at each review score
SELECT r.review_score, count(*) AS pair_count,
       avg(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE))) AS avg_fulfillment_time
FROM order_reviews r JOIN shop_orders o ON o.order_id = r.order_id
WHERE o.order_status = 'delivered'
GROUP BY r.review_score
