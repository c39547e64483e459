-- review count and mean score by delivery outcome
WITH o AS (
  SELECT DISTINCT order_id, order_delivered_customer_date, order_estimated_delivery_date
  FROM shop_orders)
SELECT CASE WHEN o.order_delivered_customer_date IS NULL THEN 'not_delivered'
            WHEN CAST(o.order_delivered_customer_date AS DATE)
                 > CAST(o.order_estimated_delivery_date AS DATE) THEN 'late'
            ELSE 'on_time' END AS delivery_bucket,
       count(*) AS review_count, CAST(avg(r.review_score) AS DOUBLE) AS avg_review_score
FROM order_reviews r JOIN o ON r.order_id = o.order_id
GROUP BY 1
