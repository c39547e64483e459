-- one row per distinct (order id, line number)
SELECT DISTINCT ON (order_id, order_item_id) order_id, order_item_id, product_id, seller_id,
       shipping_limit_date, price, freight_value
FROM order_items
