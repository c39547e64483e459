-- every day compared with every order
WITH o AS (
  SELECT DISTINCT order_id, CAST(order_purchase_timestamp AS DATE) AS bought,
         CAST(order_delivered_customer_date AS DATE) AS ended, CAST(order_estimated_delivery_date AS DATE) AS due
  FROM shop_orders
  WHERE order_delivered_customer_date IS NOT NULL OR order_status NOT IN ('delivered', 'canceled', 'unavailable')),
days AS (
  SELECT CAST(unnest(generate_series(CAST(min(order_purchase_timestamp) AS DATE),
                                     CAST(max(order_purchase_timestamp) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
  FROM shop_orders)
SELECT d.day, count(o.order_id) AS open_orders, count(o.order_id) FILTER (WHERE o.due < d.day) AS overdue_orders
FROM days d LEFT JOIN o ON o.bought <= d.day AND (o.ended IS NULL OR o.ended > d.day)
GROUP BY d.day
