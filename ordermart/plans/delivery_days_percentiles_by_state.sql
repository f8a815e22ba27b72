-- Exact nearest-rank delivery-day percentiles per customer state.
WITH d AS (
    SELECT c.customer_state,
        CAST(date_diff('day', CAST(CASE WHEN regexp_full_match(o.order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS DATE),
            CAST(CASE WHEN regexp_full_match(o.order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(o.order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS DATE)) AS INTEGER) AS days
    FROM shop_orders o LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
), r AS (
    SELECT customer_state, days,
        row_number() OVER (PARTITION BY customer_state ORDER BY days) AS rn,
        count(*) OVER (PARTITION BY customer_state) AS n
    FROM d WHERE days IS NOT NULL
)
SELECT customer_state, any_value(n) AS orders,
    any_value(days) FILTER (WHERE rn = (50 * n + 99) // 100) AS p50_days,
    any_value(days) FILTER (WHERE rn = (90 * n + 99) // 100) AS p90_days,
    any_value(days) FILTER (WHERE rn = (99 * n + 99) // 100) AS p99_days,
    max(days) AS max_days
FROM r GROUP BY customer_state
