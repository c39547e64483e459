-- mean purchase-to-delivery days over lines of delivered orders
SELECT CAST(avg(CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER)) AS DOUBLE) AS avg_shipping_time
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
WHERE o.order_status = 'delivered'
