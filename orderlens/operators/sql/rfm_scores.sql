-- recency, frequency and monetary scores from 1 to 5 per person
WITH po AS (
  SELECT DISTINCT c.customer_unique_id, o.order_id, o.order_purchase_timestamp
  FROM shop_customers c JOIN shop_orders o ON c.customer_id = o.customer_id),
lines AS (SELECT DISTINCT order_id, order_item_id, price FROM order_items),
money AS (SELECT order_id, sum(price) AS m FROM lines GROUP BY order_id),
p AS (
  SELECT po.customer_unique_id,
         CAST(date_diff('day', CAST(max(po.order_purchase_timestamp) AS DATE), current_date) AS INTEGER) AS recency_days,
         count(DISTINCT po.order_id) AS frequency
  FROM po GROUP BY po.customer_unique_id),
m AS (
  SELECT customer_unique_id, CAST(coalesce(sum(money.m), 0) AS DOUBLE) AS monetary
  FROM (SELECT DISTINCT customer_unique_id, order_id FROM po) d
  LEFT JOIN money ON d.order_id = money.order_id
  GROUP BY customer_unique_id),
f AS (SELECT p.customer_unique_id, p.recency_days, p.frequency, m.monetary
      FROM p JOIN m ON p.customer_unique_id = m.customer_unique_id)
SELECT customer_unique_id, recency_days, frequency, monetary,
       CAST(1 + (5 * (rank() OVER (ORDER BY recency_days DESC) - 1)) // count(*) OVER () AS INTEGER) AS r_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY frequency ASC) - 1)) // count(*) OVER () AS INTEGER) AS f_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY monetary ASC) - 1)) // count(*) OVER () AS INTEGER) AS m_score
FROM f
