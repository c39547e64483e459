-- per order: distinct lines with price plus freight against distinct payments
WITH ids AS (SELECT DISTINCT order_id FROM shop_orders),
l AS (SELECT order_id, count(*) AS line_count, sum(price + freight_value) AS items
      FROM (SELECT DISTINCT order_id, order_item_id, price, freight_value FROM order_items) d
      GROUP BY order_id),
p AS (SELECT order_id, count(*) AS payment_count, sum(payment_value) AS paid
      FROM (SELECT DISTINCT order_id, payment_sequential, payment_value FROM order_payments) d
      GROUP BY order_id)
SELECT ids.order_id, coalesce(l.line_count, 0) AS line_count,
       CAST(coalesce(l.items, 0) AS DOUBLE) AS items_total,
       coalesce(p.payment_count, 0) AS payment_count,
       CAST(coalesce(p.paid, 0) AS DOUBLE) AS payments_total,
       CAST(coalesce(p.paid, 0) - coalesce(l.items, 0) AS DOUBLE) AS difference
FROM ids LEFT JOIN l ON ids.order_id = l.order_id LEFT JOIN p ON ids.order_id = p.order_id
