-- satisfaction, delivery time and churn per state side by side
WITH sat AS (
  SELECT g.geolocation_state AS state, CAST(avg(r.review_score) AS DOUBLE) AS avg_review_score
  FROM shop_orders o
  JOIN shop_customers c ON o.customer_id = c.customer_id
  JOIN geolocation g ON c.customer_zip_code_prefix = g.geolocation_zip_code_prefix
  JOIN order_reviews r ON o.order_id = r.order_id
  GROUP BY g.geolocation_state),
del AS (
  SELECT g.geolocation_state AS state,
         CAST(avg(CAST(date_diff('day', CAST(o.order_approved_at AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER)) AS DOUBLE) AS avg_delivery_time
  FROM shop_orders o
  JOIN shop_customers c ON o.customer_id = c.customer_id
  JOIN geolocation g ON c.customer_zip_code_prefix = g.geolocation_zip_code_prefix
  GROUP BY g.geolocation_state),
cutoff AS (
  SELECT CAST(CAST(CAST(max(order_purchase_timestamp) AS DATE) - INTERVAL 180 DAY AS DATE) AS TIMESTAMP) AS t
  FROM shop_orders),
span AS (SELECT customer_id, max(order_purchase_timestamp) AS last_order_date
         FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id),
chu AS (
  SELECT g.geolocation_state AS state, count(*) AS num_customers,
         CAST(sum(CASE WHEN s.last_order_date < (SELECT t FROM cutoff) THEN 1 ELSE 0 END) AS DOUBLE)
           / CAST(count(*) AS DOUBLE) * 100 AS churn_rate
  FROM span s
  JOIN shop_customers c ON s.customer_id = c.customer_id
  JOIN geolocation g ON c.customer_zip_code_prefix = g.geolocation_zip_code_prefix
  GROUP BY g.geolocation_state)
SELECT coalesce(sat.state, del.state, chu.state) AS state, sat.avg_review_score,
       del.avg_delivery_time, chu.num_customers, chu.churn_rate
FROM sat FULL JOIN del ON sat.state = del.state
FULL JOIN chu ON coalesce(sat.state, del.state) = chu.state
