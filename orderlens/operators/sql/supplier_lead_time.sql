-- per seller, mean deadline-to-delivery days over lines of delivered orders
SELECT i.seller_id, CAST(avg(CAST(date_diff('day', CAST(i.shipping_limit_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER)) AS DOUBLE) AS avg_lead_time
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
WHERE o.order_status = 'delivered'
GROUP BY i.seller_id
