-- final counts of the daily purchase stream: distinct orders per purchase date
SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_date, count(DISTINCT order_id) AS order_count
FROM shop_orders GROUP BY 1
