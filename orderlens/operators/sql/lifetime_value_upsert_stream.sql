-- final per-person lifetime value over distinct payments of known orders and accounts
WITH p AS (SELECT DISTINCT ON (order_id, payment_sequential) order_id, payment_value FROM order_payments),
     o AS (SELECT DISTINCT ON (order_id) order_id, customer_id FROM shop_orders)
SELECT c.customer_unique_id, CAST(sum(p.payment_value) AS DOUBLE) AS lifetime_value
FROM p JOIN o ON p.order_id = o.order_id JOIN shop_customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_unique_id
