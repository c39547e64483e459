WITH lines AS (
    SELECT i.*, o.order_purchase_timestamp AS sold
    FROM (SELECT DISTINCT order_id, order_item_id, product_id, price FROM order_items) i
    LEFT JOIN (SELECT DISTINCT order_id, order_purchase_timestamp FROM shop_orders) o USING (order_id)),
moments AS (SELECT product_id, sold, min(price) AS lowest FROM lines WHERE sold IS NOT NULL GROUP BY 1, 2),
earlier AS (SELECT product_id, sold, lag(lowest) OVER (PARTITION BY product_id ORDER BY sold) AS previous_price FROM moments)
SELECT order_id, order_item_id, product_id, price, previous_price,
       CASE WHEN previous_price <> 0 THEN CAST(price - previous_price AS DOUBLE) / CAST(previous_price AS DOUBLE) * 100 END AS change_pct
FROM lines LEFT JOIN earlier USING (product_id, sold)
