-- Order-level punctuality per customer state.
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
), agg AS (
    SELECT customer_state, count(DISTINCT order_id) AS total_orders,
        count(*) FILTER (WHERE NOT is_late) AS on_time_orders, count(*) FILTER (WHERE is_late) AS late_orders,
        avg(delay) AS avg_delay_days, max(delay) AS max_delay_days
    FROM so GROUP BY customer_state
), rated AS (SELECT *, CAST(round(CAST(CAST(CAST(on_time_orders AS DOUBLE) / total_orders AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS on_time_rate FROM agg)
SELECT *, CAST(rank() OVER (ORDER BY on_time_rate DESC NULLS LAST) AS INTEGER) AS performance_rank FROM rated
