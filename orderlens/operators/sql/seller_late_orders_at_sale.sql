WITH sales AS (
    SELECT DISTINCT order_id, i.seller_id, o.* EXCLUDE (order_id)
    FROM order_items i JOIN shop_orders o USING (order_id))
SELECT a.order_id, a.seller_id, a.order_purchase_timestamp, count(b.order_id) AS late_orders,
       max(CAST(a.order_purchase_timestamp AS DATE) - CAST(b.order_estimated_delivery_date AS DATE)) AS longest_days_late
FROM sales a LEFT JOIN sales b ON a.seller_id = b.seller_id
    AND b.order_purchase_timestamp < a.order_purchase_timestamp
    AND CAST(b.order_estimated_delivery_date AS DATE) < CAST(a.order_purchase_timestamp AS DATE)
    AND (b.order_delivered_customer_date IS NULL OR b.order_delivered_customer_date > a.order_purchase_timestamp)
    AND b.order_status NOT IN ('canceled', 'unavailable')
    AND NOT (b.order_status = 'delivered' AND b.order_delivered_customer_date IS NULL)
GROUP BY 1, 2, 3
