SELECT purchase_month, customer_state, product_category_name, CAST(grouping(purchase_month) AS INTEGER) AS all_months,
       CAST(grouping(customer_state) AS INTEGER) AS all_states, CAST(grouping(product_category_name) AS INTEGER) AS all_categories,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count, CAST(sum(price) AS DOUBLE) AS revenue
FROM (
    SELECT i.order_id, i.price, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS purchase_month,
           c.customer_state, p.product_category_name
    FROM (SELECT DISTINCT order_id, order_item_id, product_id, price FROM order_items) i
    LEFT JOIN (SELECT DISTINCT order_id, customer_id, order_purchase_timestamp FROM shop_orders) o USING (order_id)
    LEFT JOIN shop_customers c USING (customer_id) LEFT JOIN products p USING (product_id))
GROUP BY CUBE (purchase_month, customer_state, product_category_name)
HAVING count(*) > 0
