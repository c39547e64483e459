-- one row per order; every measure looked up for the order by itself
SELECT o.order_id, o.order_status, c.customer_unique_id, c.customer_state,
       (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_items) i
        WHERE i.order_id = o.order_id) AS line_count,
       CAST(coalesce((SELECT sum(price + freight_value)
                      FROM (SELECT DISTINCT order_id, order_item_id, price, freight_value FROM order_items) i
                      WHERE i.order_id = o.order_id), 0) AS DOUBLE) AS order_value,
       (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id, shipping_limit_date FROM order_items) i
        WHERE i.order_id = o.order_id AND i.shipping_limit_date < o.order_delivered_carrier_date) AS late_lines,
       CAST(CAST(o.order_delivered_customer_date AS DATE) - CAST(o.order_estimated_delivery_date AS DATE) AS INTEGER) AS days_late,
       (SELECT avg(review_score) FROM order_reviews r WHERE r.order_id = o.order_id) AS avg_review_score
FROM (SELECT DISTINCT * FROM shop_orders) o
LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
