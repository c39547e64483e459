-- lead time from shipping deadline to delivery per seller state
SELECT s.seller_state, count(*) AS line_count,
       CAST(avg(CAST(date_diff('day', CAST(i.shipping_limit_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER)) AS DOUBLE) AS avg_lead_time
FROM order_items i
JOIN shop_orders o ON i.order_id = o.order_id
JOIN sellers s ON i.seller_id = s.seller_id
WHERE o.order_status = 'delivered'
GROUP BY s.seller_state
