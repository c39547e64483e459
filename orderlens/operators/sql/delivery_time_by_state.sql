-- mean approval-to-delivery days per directory state over the raw fanned-out join
SELECT g.geolocation_state AS state,
       CAST(avg(CAST(date_diff('day', CAST(o.order_approved_at AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER)) AS DOUBLE) AS avg_delivery_time
FROM shop_orders o
JOIN shop_customers c ON o.customer_id = c.customer_id
JOIN geolocation g ON c.customer_zip_code_prefix = g.geolocation_zip_code_prefix
GROUP BY g.geolocation_state
ORDER BY avg_delivery_time ASC NULLS FIRST, state
