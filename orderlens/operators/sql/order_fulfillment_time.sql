-- purchase-to-delivery days per delivered order row
SELECT order_id, CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS fulfillment_time
FROM shop_orders WHERE order_status = 'delivered'
