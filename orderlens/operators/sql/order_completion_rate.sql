-- share of order rows with status delivered
SELECT count(*) AS total_count,
       count(*) FILTER (WHERE order_status = 'delivered') AS completed_count,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE order_status = 'delivered') AS DOUBLE)
                 / CAST(count(*) AS DOUBLE) * 100 END AS order_completion_rate
FROM shop_orders
