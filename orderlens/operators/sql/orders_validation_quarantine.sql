-- (order, reason, rows) for every validation rule an order's rows break
WITH f AS (
  SELECT o.order_id,
         NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id) AS unknown_account,
         (o.order_status = 'delivered' AND o.order_delivered_customer_date IS NULL) AS delivered_without_date,
         coalesce(o.order_approved_at < o.order_purchase_timestamp, false)
         OR coalesce(o.order_delivered_carrier_date < o.order_purchase_timestamp, false)
         OR coalesce(o.order_delivered_customer_date < o.order_purchase_timestamp, false)
         OR coalesce(o.order_delivered_customer_date < o.order_delivered_carrier_date, false) AS date_order
  FROM shop_orders o)
SELECT order_id, 'repeated_row' AS reason, count(*) AS row_count FROM f GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT order_id, 'unknown_account', count(*) FROM f WHERE unknown_account GROUP BY order_id
UNION ALL
SELECT order_id, 'delivered_without_date', count(*) FROM f WHERE delivered_without_date GROUP BY order_id
UNION ALL
SELECT order_id, 'date_order', count(*) FROM f WHERE date_order GROUP BY order_id
