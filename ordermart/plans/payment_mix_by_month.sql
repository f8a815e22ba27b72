-- Payments, orders and value per payment type and purchase month.
WITH o AS (
    SELECT order_id, strftime(CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END, '%Y-%m') AS month FROM shop_orders
), j AS (
    SELECT o.month, p.payment_type, p.order_id, CASE WHEN regexp_full_match(p.payment_value, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(p.payment_value AS DECIMAL(38,8)) END AS v
    FROM order_payments p JOIN o ON o.order_id = p.order_id WHERE o.month IS NOT NULL
), t AS (
    SELECT month, payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders, sum(v) AS val
    FROM j GROUP BY 1, 2
)
SELECT month, payment_type, payments, orders, CAST(val AS DOUBLE) AS value,
    CAST(val AS DOUBLE) / nullif(CAST(sum(val) OVER (PARTITION BY month) AS DOUBLE), 0) AS value_share
FROM t
