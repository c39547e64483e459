-- per first-purchase month: persons and the share with a second distinct order
WITH p AS (
  SELECT c.customer_unique_id, min(o.order_purchase_timestamp) AS first,
         count(DISTINCT o.order_id) AS orders
  FROM shop_customers c JOIN shop_orders o ON c.customer_id = o.customer_id
  GROUP BY c.customer_unique_id)
SELECT CAST(date_trunc('month', first) AS DATE) AS cohort_month, count(*) AS persons,
       count(*) FILTER (WHERE orders >= 2) AS repeat_persons,
       CAST(count(*) FILTER (WHERE orders >= 2) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS repeat_rate
FROM p GROUP BY 1
