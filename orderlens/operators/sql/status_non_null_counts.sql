-- per order status, non-null values of each wide-line column
SELECT o.order_status,
       count(i.order_id) AS order_id, count(i.order_item_id) AS order_item_id,
       count(i.product_id) AS product_id, count(i.seller_id) AS seller_id,
       count(i.shipping_limit_date) AS shipping_limit_date, count(i.price) AS price,
       count(i.freight_value) AS freight_value, count(o.customer_id) AS customer_id,
       count(o.order_purchase_timestamp) AS order_purchase_timestamp,
       count(o.order_approved_at) AS order_approved_at,
       count(o.order_delivered_carrier_date) AS order_delivered_carrier_date,
       count(o.order_delivered_customer_date) AS order_delivered_customer_date,
       count(o.order_estimated_delivery_date) AS order_estimated_delivery_date,
       count(p.product_category_name) AS product_category_name
FROM order_items i
JOIN shop_orders o ON i.order_id = o.order_id
JOIN products p ON i.product_id = p.product_id
WHERE o.order_status IS NOT NULL
GROUP BY o.order_status
