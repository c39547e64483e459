-- sellers holding at least one percent of all order lines
WITH c AS (SELECT seller_id, count(*) AS lines FROM order_items GROUP BY seller_id),
     n AS (SELECT count(*) AS total FROM order_items)
SELECT seller_id, CAST(lines AS DOUBLE) AS approx_lines,
       CAST(lines AS DOUBLE) / CAST(total AS DOUBLE) AS share
FROM c, n WHERE lines >= total * 0.01
