-- Sellers active in 2018 without orders in the last 90 days of data.
WITH o AS (
    SELECT order_id, CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS ts FROM shop_orders
), ref AS (SELECT max(CAST(ts AS DATE)) AS d FROM o), j AS (
    SELECT l.seller_id, l.order_id, CASE WHEN regexp_full_match(l.price, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(l.price AS DECIMAL(38,8)) END AS price, o.ts
    FROM order_lines l JOIN o ON o.order_id = l.order_id WHERE o.ts IS NOT NULL
)
SELECT seller_id, count(DISTINCT order_id) FILTER (WHERE year(ts) = 2018) AS orders_2018,
    CAST(sum(price) FILTER (WHERE year(ts) = 2018) AS DOUBLE) AS revenue_2018, max(ts) AS last_purchase
FROM j CROSS JOIN ref
GROUP BY seller_id, ref.d
HAVING count(*) FILTER (WHERE year(ts) = 2018) > 0
   AND count(*) FILTER (WHERE CAST(ts AS DATE) >= ref.d - 89) = 0
