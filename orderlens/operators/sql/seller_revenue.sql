-- per seller over distinct lines: lines, orders, revenue, freight
WITH l AS (SELECT DISTINCT order_id, order_item_id, seller_id, price, freight_value FROM order_items)
SELECT seller_id, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       CAST(sum(price) AS DOUBLE) AS revenue, CAST(sum(freight_value) AS DOUBLE) AS freight
FROM l GROUP BY seller_id
