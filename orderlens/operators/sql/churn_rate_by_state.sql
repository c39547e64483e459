-- fanned-out accounts and churn share per directory state
WITH cutoff AS (
  SELECT CAST(CAST(CAST(max(order_purchase_timestamp) AS DATE) - INTERVAL 180 DAY AS DATE) AS TIMESTAMP) AS t
  FROM shop_orders),
span AS (SELECT customer_id, max(order_purchase_timestamp) AS last_order_date
         FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT g.geolocation_state AS state, count(*) AS num_customers,
       CAST(sum(CASE WHEN s.last_order_date < (SELECT t FROM cutoff) THEN 1 ELSE 0 END) AS DOUBLE)
         / CAST(count(*) AS DOUBLE) * 100 AS churn_rate
FROM span s
JOIN shop_customers c ON s.customer_id = c.customer_id
JOIN geolocation g ON c.customer_zip_code_prefix = g.geolocation_zip_code_prefix
GROUP BY g.geolocation_state
ORDER BY churn_rate DESC NULLS LAST, state
