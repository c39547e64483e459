-- per seller, distinct lines handed to the carrier and the late share
WITH l AS (SELECT DISTINCT order_id, order_item_id, seller_id, shipping_limit_date FROM order_items),
     o AS (SELECT DISTINCT order_id, order_delivered_carrier_date FROM shop_orders
           WHERE order_delivered_carrier_date IS NOT NULL)
SELECT l.seller_id, count(*) AS shipped_lines,
       count(*) FILTER (WHERE l.shipping_limit_date < o.order_delivered_carrier_date) AS late_lines,
       CAST(count(*) FILTER (WHERE l.shipping_limit_date < o.order_delivered_carrier_date) AS DOUBLE)
         / CAST(count(*) AS DOUBLE) * 100 AS late_rate
FROM l JOIN o ON l.order_id = o.order_id
GROUP BY l.seller_id
