-- latest purchase and the date 180 days before it
SELECT max(order_purchase_timestamp) AS last_purchase_date,
       CAST(CAST(max(order_purchase_timestamp) AS DATE) - INTERVAL 180 DAY AS DATE) AS churn_threshold_date
FROM shop_orders
