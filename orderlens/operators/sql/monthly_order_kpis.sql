-- per purchase month: orders, delivered orders, completion rate, mean delivery days
WITH o AS (
  SELECT DISTINCT order_id, order_status, order_purchase_timestamp, order_delivered_customer_date
  FROM shop_orders)
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month,
       count(*) AS order_count,
       count(*) FILTER (WHERE order_status = 'delivered') AS delivered_count,
       CAST(count(*) FILTER (WHERE order_status = 'delivered') AS DOUBLE)
         / CAST(count(*) AS DOUBLE) * 100 AS completion_rate,
       CAST(avg(CASE WHEN order_status = 'delivered'
                     THEN CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS INTEGER) END) AS DOUBLE)
         AS avg_delivery_days
FROM o GROUP BY 1
