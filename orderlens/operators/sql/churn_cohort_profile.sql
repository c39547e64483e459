-- churned against retained rows of the churn table
WITH behavior AS (
  SELECT c.customer_unique_id, count(*) AS total_orders, CAST(sum(i.price) AS DOUBLE) AS total_spent,
         CAST(sum(i.price) AS DOUBLE) / count(*) AS avg_order_value
  FROM shop_customers c JOIN shop_orders o ON c.customer_id = o.customer_id
  JOIN order_items i ON o.order_id = i.order_id
  GROUP BY c.customer_unique_id),
age AS (
  SELECT DISTINCT c.customer_unique_id, o.order_id, o.order_purchase_timestamp,
         CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), current_date) AS INTEGER) AS days_since_last_purchase
  FROM shop_customers c JOIN shop_orders o ON c.customer_id = o.customer_id),
score AS (
  SELECT a.customer_unique_id, CAST(avg(r.review_score) AS DOUBLE) AS avg_review_score
  FROM age a JOIN order_reviews r ON a.order_id = r.order_id
  GROUP BY a.customer_unique_id),
features AS (
  SELECT DISTINCT b.customer_unique_id, b.total_spent, b.avg_order_value, b.total_orders,
         s.avg_review_score, a.days_since_last_purchase,
         CASE WHEN a.days_since_last_purchase > 180 THEN 1 ELSE 0 END AS churned
  FROM behavior b
  JOIN score s ON b.customer_unique_id = s.customer_unique_id
  JOIN age a ON b.customer_unique_id = a.customer_unique_id)
SELECT churned, avg(total_spent) AS avg_total_spent, avg(avg_order_value) AS avg_order_value,
       CAST(avg(total_orders) AS DOUBLE) AS avg_total_orders, avg(avg_review_score) AS avg_review_score,
       count(*) AS num_customers
FROM features GROUP BY churned
