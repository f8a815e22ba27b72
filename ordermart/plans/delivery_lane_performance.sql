-- Lateness and freight per seller-state to customer-state lane.
WITH so AS (
    SELECT o.order_id, o.customer_id, c.customer_unique_id, c.customer_state, o.order_status, o.purchase_ts,
        p.paid, o.delay, coalesce(o.delay > 0, false) AS is_late
    FROM (
        SELECT order_id, customer_id, order_status,
            CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS purchase_ts,
            CAST(date_diff('day', CAST(CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS DATE),
                CAST(CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS DATE)) AS INTEGER) AS delay
        FROM shop_orders
    ) o
    LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
    LEFT JOIN (
        SELECT order_id, sum(CASE WHEN regexp_full_match(payment_value, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(payment_value AS DECIMAL(38,8)) END) AS paid FROM order_payments GROUP BY order_id
    ) p ON p.order_id = o.order_id
),
si AS (
    SELECT l.order_id, l.product_id, l.seller_id, s.seller_state, s.seller_zip_code_prefix,
        CASE WHEN regexp_full_match(l.price, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(l.price AS DECIMAL(38,8)) END AS price, CASE WHEN regexp_full_match(l.freight_value, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(l.freight_value AS DECIMAL(38,8)) END AS freight
    FROM order_lines l
    LEFT JOIN sellers s ON s.seller_id = l.seller_id
), lines AS (
    SELECT si.order_id, si.seller_state, so.customer_state, si.freight, so.delay, so.is_late
    FROM si JOIN so ON so.order_id = si.order_id
), pairs AS (
    SELECT DISTINCT order_id, seller_state, customer_state, delay, is_late FROM lines
), p AS (
    SELECT seller_state, customer_state, count(DISTINCT order_id) AS orders,
        count(DISTINCT order_id) FILTER (WHERE is_late) AS late_orders, avg(delay) AS avg_delay_days
    FROM pairs GROUP BY 1, 2
), f AS (
    SELECT seller_state, customer_state, CAST(sum(freight) AS DOUBLE) / nullif(count(freight), 0) AS avg_freight
    FROM lines GROUP BY 1, 2
)
SELECT p.seller_state, p.customer_state, p.orders, p.late_orders,
    CAST(p.late_orders AS DOUBLE) / p.orders AS late_rate, p.avg_delay_days, f.avg_freight
FROM p JOIN f ON f.seller_state IS NOT DISTINCT FROM p.seller_state
    AND f.customer_state IS NOT DISTINCT FROM p.customer_state
