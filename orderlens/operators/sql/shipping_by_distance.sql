WITH points AS (
    SELECT geolocation_zip_code_prefix AS zip, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng
    FROM (SELECT DISTINCT * FROM geolocation) GROUP BY 1),
lines AS (
    SELECT i.freight_value, o.*, c.lat AS lat_a, c.lng AS lng_a, s.lat AS lat_b, s.lng AS lng_b
    FROM (SELECT DISTINCT order_id, order_item_id, seller_id, freight_value FROM order_items) i
    JOIN (SELECT DISTINCT * FROM shop_orders) o USING (order_id)
    JOIN shop_customers cu USING (customer_id) JOIN points c ON c.zip = cu.customer_zip_code_prefix
    JOIN sellers se USING (seller_id) JOIN points s ON s.zip = se.seller_zip_code_prefix
    WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL),
measured AS (
    SELECT *, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(lat_b - lat_a) / 2), 2)
        + cos(radians(lat_a)) * cos(radians(lat_b)) * pow(sin(radians(lng_b - lng_a) / 2), 2)))) AS km
    FROM lines)
SELECT CAST(floor(km / 250) * 250 AS INTEGER) AS band_start_km, count(*) AS line_count,
       CAST(sum(freight_value) AS DOUBLE) / count(*) AS avg_freight,
       avg(CAST(order_delivered_customer_date AS DATE) - CAST(order_purchase_timestamp AS DATE)) AS avg_delivery_days,
       100.0 * count(*) FILTER (CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE))
           / count(*) AS late_rate
FROM measured GROUP BY 1
