-- orphan rows and keys per declared relation
SELECT 'shop_orders' AS child_table, 'customer_id' AS child_column, 'shop_customers' AS parent_table,
       count(*) AS orphan_rows, count(DISTINCT c.customer_id) AS orphan_keys
FROM shop_orders c WHERE c.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_customers p WHERE p.customer_id = c.customer_id)
UNION ALL
SELECT 'order_items' AS child_table, 'order_id' AS child_column, 'shop_orders' AS parent_table,
       count(*) AS orphan_rows, count(DISTINCT c.order_id) AS orphan_keys
FROM order_items c WHERE c.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)
UNION ALL
SELECT 'order_payments' AS child_table, 'order_id' AS child_column, 'shop_orders' AS parent_table,
       count(*) AS orphan_rows, count(DISTINCT c.order_id) AS orphan_keys
FROM order_payments c WHERE c.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)
UNION ALL
SELECT 'order_reviews' AS child_table, 'order_id' AS child_column, 'shop_orders' AS parent_table,
       count(*) AS orphan_rows, count(DISTINCT c.order_id) AS orphan_keys
FROM order_reviews c WHERE c.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)
UNION ALL
SELECT 'order_items' AS child_table, 'product_id' AS child_column, 'products' AS parent_table,
       count(*) AS orphan_rows, count(DISTINCT c.product_id) AS orphan_keys
FROM order_items c WHERE c.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)
UNION ALL
SELECT 'order_items' AS child_table, 'seller_id' AS child_column, 'sellers' AS parent_table,
       count(*) AS orphan_rows, count(DISTINCT c.seller_id) AS orphan_keys
FROM order_items c WHERE c.seller_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sellers p WHERE p.seller_id = c.seller_id)
UNION ALL
SELECT 'shop_customers' AS child_table, 'customer_zip_code_prefix' AS child_column, 'geolocation' AS parent_table,
       count(*) AS orphan_rows, count(DISTINCT c.customer_zip_code_prefix) AS orphan_keys
FROM shop_customers c WHERE c.customer_zip_code_prefix IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM geolocation p WHERE p.geolocation_zip_code_prefix = c.customer_zip_code_prefix)
UNION ALL
SELECT 'sellers' AS child_table, 'seller_zip_code_prefix' AS child_column, 'geolocation' AS parent_table,
       count(*) AS orphan_rows, count(DISTINCT c.seller_zip_code_prefix) AS orphan_keys
FROM sellers c WHERE c.seller_zip_code_prefix IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM geolocation p WHERE p.geolocation_zip_code_prefix = c.seller_zip_code_prefix)
UNION ALL
SELECT 'products' AS child_table, 'product_category_name' AS child_column, 'category_translation' AS parent_table,
       count(*) AS orphan_rows, count(DISTINCT c.product_category_name) AS orphan_keys
FROM products c WHERE c.product_category_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM category_translation p WHERE p.product_category_name = c.product_category_name)
