-- the ten persons with the highest total payments
WITH v AS (
  SELECT c.customer_unique_id, CAST(sum(pay.payment_value) AS DOUBLE) AS lifetime_value
  FROM order_payments pay
  JOIN shop_orders o ON pay.order_id = o.order_id
  JOIN shop_customers c ON o.customer_id = c.customer_id
  GROUP BY c.customer_unique_id)
SELECT CAST(row_number() OVER (ORDER BY lifetime_value DESC, customer_unique_id) AS INTEGER) AS rank,
       customer_unique_id, lifetime_value
FROM v ORDER BY lifetime_value DESC, customer_unique_id LIMIT 10
