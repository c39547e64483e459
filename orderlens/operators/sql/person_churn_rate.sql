-- churn per person over all their accounts
WITH cutoff AS (
  SELECT CAST(CAST(CAST(max(order_purchase_timestamp) AS DATE) - INTERVAL 180 DAY AS DATE) AS TIMESTAMP) AS t
  FROM shop_orders),
p AS (SELECT c.customer_unique_id, max(o.order_purchase_timestamp) AS last
      FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
      GROUP BY c.customer_unique_id)
SELECT count(*) AS num_persons,
       count(*) FILTER (WHERE last < (SELECT t FROM cutoff)) AS churned_persons,
       CASE WHEN count(*) = 0 THEN NULL ELSE
         CAST(count(*) FILTER (WHERE last < (SELECT t FROM cutoff)) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100
       END AS churn_rate
FROM p
