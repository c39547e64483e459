-- pairs of products within an order, against their separate frequencies
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items),
     n AS (SELECT product_id, count(*) AS orders FROM b GROUP BY product_id)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS pair_orders,
       any_value(p.orders) AS orders_a, any_value(q.orders) AS orders_b,
       CAST(count(*) * (SELECT count(DISTINCT order_id) FROM order_items) AS DOUBLE)
         / (any_value(p.orders) * any_value(q.orders)) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN n p ON p.product_id = x.product_id JOIN n q ON q.product_id = y.product_id
GROUP BY x.product_id, y.product_id
