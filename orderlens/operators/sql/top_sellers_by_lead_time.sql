-- the ten sellers with the longest mean lead time
WITH lead AS (
  SELECT i.seller_id, CAST(avg(CAST(date_diff('day', CAST(i.shipping_limit_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER)) AS DOUBLE) AS avg_lead_time
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
  WHERE o.order_status = 'delivered'
  GROUP BY i.seller_id)
SELECT CAST(row_number() OVER (ORDER BY avg_lead_time DESC, seller_id) AS INTEGER) AS rank,
       seller_id, avg_lead_time
FROM lead WHERE avg_lead_time IS NOT NULL
ORDER BY avg_lead_time DESC, seller_id
LIMIT 10
