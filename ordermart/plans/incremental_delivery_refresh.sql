-- Delivery performance per seller state over orders merged with the change feed.
WITH m AS (
WITH u AS (
    SELECT DISTINCT * FROM order_updates 
), w AS (
    SELECT * FROM u
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT coalesce(w.order_id, o.order_id) AS order_id,
    CASE WHEN w.update_id IS NOT NULL THEN w.customer_id ELSE o.customer_id END AS customer_id,
    CASE WHEN w.update_id IS NOT NULL THEN w.order_status ELSE o.order_status END AS order_status,
    CASE WHEN w.update_id IS NOT NULL THEN w.order_purchase_timestamp ELSE o.order_purchase_timestamp END AS order_purchase_timestamp,
    CASE WHEN w.update_id IS NOT NULL THEN w.order_approved_at ELSE o.order_approved_at END AS order_approved_at,
    CASE WHEN w.update_id IS NOT NULL THEN w.order_delivered_carrier_date ELSE o.order_delivered_carrier_date END AS order_delivered_carrier_date,
    CASE WHEN w.update_id IS NOT NULL THEN w.order_delivered_customer_date ELSE o.order_delivered_customer_date END AS order_delivered_customer_date,
    CASE WHEN w.update_id IS NOT NULL THEN w.order_estimated_delivery_date ELSE o.order_estimated_delivery_date END AS order_estimated_delivery_date,
    w.update_id AS last_update_id
FROM shop_orders o
FULL OUTER JOIN w ON w.order_id = o.order_id
), o AS (
    SELECT order_id,
        CAST(date_diff('day', CAST(CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS DATE),
            CAST(CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS DATE)) AS INTEGER) AS delay
    FROM m
), rows AS (
    SELECT DISTINCT l.order_id, s.seller_state, o.delay, coalesce(o.delay > 0, false) AS is_late
    FROM order_lines l
    LEFT JOIN sellers s ON s.seller_id = l.seller_id
    JOIN o ON o.order_id = l.order_id
), agg AS (
    SELECT seller_state, count(DISTINCT order_id) AS total_orders,
        count(*) FILTER (WHERE NOT is_late) AS on_time_orders,
        count(*) FILTER (WHERE is_late) AS late_orders,
        avg(delay) AS avg_delay_days, max(delay) AS max_delay_days
    FROM rows GROUP BY seller_state
), rated AS (
    SELECT *, CAST(round(CAST(CAST(CAST(on_time_orders AS DOUBLE) / total_orders AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS on_time_rate FROM agg
)
SELECT *, CAST(rank() OVER (ORDER BY on_time_rate DESC NULLS LAST) AS INTEGER) AS performance_rank FROM rated
