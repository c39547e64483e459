-- per account, mean of price times line number
SELECT o.customer_id, CAST(sum(i.price * i.order_item_id) AS DOUBLE) / count(*) AS avg_order_value
FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id
GROUP BY o.customer_id
