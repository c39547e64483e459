-- undelivered orders past their estimated day, as of the latest purchase
SELECT o.order_id, o.customer_id, o.order_status,
       CASE WHEN o.order_delivered_carrier_date IS NOT NULL THEN 'with_carrier'
            WHEN o.order_approved_at IS NOT NULL THEN 'approved' ELSE 'purchased' END AS stage,
       CAST(p.today - CAST(o.order_estimated_delivery_date AS DATE) AS INTEGER) AS days_overdue,
       CAST(coalesce(v.order_value, 0) AS DOUBLE) AS order_value
FROM (SELECT DISTINCT * FROM shop_orders) o
CROSS JOIN (SELECT CAST(max(order_purchase_timestamp) AS DATE) AS today FROM shop_orders) p
LEFT JOIN (SELECT order_id, sum(price + freight_value) AS order_value
           FROM (SELECT DISTINCT order_id, order_item_id, price, freight_value FROM order_items)
           GROUP BY order_id) v ON v.order_id = o.order_id
WHERE o.order_delivered_customer_date IS NULL
  AND o.order_status NOT IN ('delivered', 'canceled', 'unavailable')
  AND CAST(o.order_estimated_delivery_date AS DATE) < p.today
