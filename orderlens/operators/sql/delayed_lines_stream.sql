-- final output of the late-to-carrier line stream: every late (line, order) pair with a known product
SELECT i.order_id, i.seller_id, i.shipping_limit_date, i.price, i.freight_value, i.product_id,
       p.product_category_name, o.customer_id, o.order_status, o.order_purchase_timestamp,
       o.order_delivered_carrier_date, o.order_delivered_customer_date,
       o.order_estimated_delivery_date
FROM order_items i
JOIN shop_orders o ON i.order_id = o.order_id
JOIN products p ON i.product_id = p.product_id
WHERE i.shipping_limit_date < o.order_delivered_carrier_date
