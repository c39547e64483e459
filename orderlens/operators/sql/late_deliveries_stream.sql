-- final output of the late-delivery alert stream: each late order once
SELECT DISTINCT order_id, customer_id, order_status, order_estimated_delivery_date,
       order_delivered_customer_date,
       CAST(date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS days_late
FROM shop_orders
WHERE CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE)
