-- rows, distinct rows and distinct first-column values per raw table
SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date FROM shop_orders)) AS distinct_row_count,
       (SELECT count(DISTINCT order_id) FROM shop_orders) AS first_column_distinct
UNION ALL
SELECT 'order_items' AS table_name, (SELECT count(*) FROM order_items) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value FROM order_items)) AS distinct_row_count,
       (SELECT count(DISTINCT order_id) FROM order_items) AS first_column_distinct
UNION ALL
SELECT 'order_payments' AS table_name, (SELECT count(*) FROM order_payments) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value FROM order_payments)) AS distinct_row_count,
       (SELECT count(DISTINCT order_id) FROM order_payments) AS first_column_distinct
UNION ALL
SELECT 'order_reviews' AS table_name, (SELECT count(*) FROM order_reviews) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp FROM order_reviews)) AS distinct_row_count,
       (SELECT count(DISTINCT review_id) FROM order_reviews) AS first_column_distinct
UNION ALL
SELECT 'shop_customers' AS table_name, (SELECT count(*) FROM shop_customers) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state FROM shop_customers)) AS distinct_row_count,
       (SELECT count(DISTINCT customer_id) FROM shop_customers) AS first_column_distinct
UNION ALL
SELECT 'geolocation' AS table_name, (SELECT count(*) FROM geolocation) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state FROM geolocation)) AS distinct_row_count,
       (SELECT count(DISTINCT geolocation_zip_code_prefix) FROM geolocation) AS first_column_distinct
UNION ALL
SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT product_id, product_category_name, product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm FROM products)) AS distinct_row_count,
       (SELECT count(DISTINCT product_id) FROM products) AS first_column_distinct
UNION ALL
SELECT 'sellers' AS table_name, (SELECT count(*) FROM sellers) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM sellers)) AS distinct_row_count,
       (SELECT count(DISTINCT seller_id) FROM sellers) AS first_column_distinct
UNION ALL
SELECT 'category_translation' AS table_name, (SELECT count(*) FROM category_translation) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT product_category_name, product_category_name_english FROM category_translation)) AS distinct_row_count,
       (SELECT count(DISTINCT product_category_name) FROM category_translation) AS first_column_distinct
