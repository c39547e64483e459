-- order count, weighted spend, recency and frequency on every account row
WITH cnt AS (SELECT customer_id, count(order_id) AS total_orders FROM shop_orders GROUP BY customer_id),
     spend AS (SELECT o.customer_id, CAST(sum(i.price * i.order_item_id) AS DOUBLE) AS total_spent,
                      CAST(sum(i.price * i.order_item_id) AS DOUBLE) / count(*) AS avg_order_value
               FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id
               GROUP BY o.customer_id),
     rec AS (SELECT customer_id,
                    CAST(date_diff('day', CAST(max(order_purchase_timestamp) AS DATE), current_date) AS INTEGER) AS recency
             FROM shop_orders GROUP BY customer_id),
     freq AS (SELECT customer_id, count(*) AS frequency FROM shop_orders
              WHERE order_purchase_timestamp >= CAST(current_date - INTERVAL 180 DAY AS TIMESTAMP)
              GROUP BY customer_id)
SELECT c.customer_unique_id, cnt.total_orders, spend.total_spent, spend.avg_order_value,
       rec.recency, freq.frequency
FROM shop_customers c
LEFT JOIN cnt ON c.customer_id = cnt.customer_id
LEFT JOIN spend ON c.customer_id = spend.customer_id
LEFT JOIN rec ON c.customer_id = rec.customer_id
LEFT JOIN freq ON c.customer_id = freq.customer_id
ORDER BY cnt.total_orders DESC NULLS LAST, c.customer_unique_id
