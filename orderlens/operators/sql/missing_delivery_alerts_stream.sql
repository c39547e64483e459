SELECT DISTINCT order_id, customer_id, CAST(order_estimated_delivery_date AS DATE) + 1 AS alert_date,
       CASE WHEN CAST(order_delivered_carrier_date AS DATE) <= CAST(order_estimated_delivery_date AS DATE) THEN 'with_carrier'
            WHEN CAST(order_approved_at AS DATE) <= CAST(order_estimated_delivery_date AS DATE) THEN 'approved'
            ELSE 'purchased' END AS stage
FROM shop_orders
WHERE order_status NOT IN ('canceled', 'unavailable')
  AND NOT (order_status = 'delivered' AND order_delivered_customer_date IS NULL)
  AND CAST(order_estimated_delivery_date AS DATE) < (SELECT CAST(max(order_purchase_timestamp) AS DATE) FROM shop_orders)
  AND (order_delivered_customer_date IS NULL
       OR CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE))
