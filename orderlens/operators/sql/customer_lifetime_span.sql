-- first and last purchase per account and the days between
SELECT customer_id, min(order_purchase_timestamp) AS first_order_date,
       max(order_purchase_timestamp) AS last_order_date,
       CAST(date_diff('day', CAST(min(order_purchase_timestamp) AS DATE), CAST(max(order_purchase_timestamp) AS DATE)) AS INTEGER) AS customer_lifetime_days
FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
