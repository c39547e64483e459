-- per customer state, days from the estimated to the actual delivery day
WITH o AS (
  SELECT DISTINCT order_id, customer_id, order_delivered_customer_date, order_estimated_delivery_date
  FROM shop_orders
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
d AS (
  SELECT c.customer_state, CAST(date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS d
  FROM o JOIN shop_customers c ON o.customer_id = c.customer_id)
SELECT customer_state, count(*) AS order_count, CAST(avg(d) AS DOUBLE) AS avg_days_after_estimate,
       count(*) FILTER (WHERE d > 0) AS late_orders,
       CAST(count(*) FILTER (WHERE d > 0) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS late_rate
FROM d GROUP BY customer_state
