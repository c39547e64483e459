-- mean fulfillment time of delivered order rows
SELECT CAST(avg(CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS INTEGER)) AS DOUBLE) AS avg_fulfillment_time
FROM shop_orders WHERE order_status = 'delivered'
