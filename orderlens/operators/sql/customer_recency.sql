-- per account, days from the last purchase to today
SELECT customer_id,
       CAST(date_diff('day', CAST(max(order_purchase_timestamp) AS DATE), current_date) AS INTEGER) AS recency
FROM shop_orders GROUP BY customer_id
