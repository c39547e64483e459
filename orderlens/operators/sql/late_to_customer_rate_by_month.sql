-- per purchase month, delivered orders and the share late to the customer
WITH o AS (
  SELECT DISTINCT order_id, order_purchase_timestamp, order_delivered_customer_date,
         order_estimated_delivery_date
  FROM shop_orders
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL)
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month,
       count(*) AS delivered_orders,
       count(*) FILTER (WHERE CAST(order_delivered_customer_date AS DATE)
                              > CAST(order_estimated_delivery_date AS DATE)) AS late_orders,
       CAST(count(*) FILTER (WHERE CAST(order_delivered_customer_date AS DATE)
                                   > CAST(order_estimated_delivery_date AS DATE)) AS DOUBLE)
         / CAST(count(*) AS DOUBLE) * 100 AS late_rate
FROM o GROUP BY 1
