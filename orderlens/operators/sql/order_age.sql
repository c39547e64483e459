-- per distinct person, order and purchase time: days to today
SELECT DISTINCT c.customer_unique_id, o.order_id, o.order_purchase_timestamp,
       CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), current_date) AS INTEGER) AS days_since_last_purchase
FROM shop_customers c JOIN shop_orders o ON c.customer_id = o.customer_id
