-- per payment type over distinct payments: count, orders, value and share
WITH p AS (
  SELECT DISTINCT ON (order_id, payment_sequential) order_id, payment_sequential, payment_type,
         payment_installments, payment_value
  FROM order_payments),
t AS (SELECT sum(payment_value) AS total FROM p)
SELECT payment_type, count(*) AS payment_count, count(DISTINCT order_id) AS order_count,
       CAST(sum(payment_value) AS DOUBLE) AS total_value,
       CAST(sum(payment_value) AS DOUBLE) / CAST((SELECT total FROM t) AS DOUBLE) * 100 AS value_share,
       CAST(avg(payment_installments) AS DOUBLE) AS avg_installments
FROM p GROUP BY payment_type
