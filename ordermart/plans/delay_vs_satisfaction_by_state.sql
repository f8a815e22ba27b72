-- Review score and negative share per delay range and customer state.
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
sr AS (
    SELECT review_id, order_id, TRY_CAST(trunc(CASE WHEN regexp_full_match(review_score, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(review_score AS DECIMAL(38,8)) END) AS INTEGER) AS score, review_comment_message AS message,
        CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') END AS created, CASE WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') END AS answered
    FROM order_reviews
), j AS (
    SELECT so.order_id, so.customer_state, sr.score,
        CASE WHEN so.delay < 0 THEN 'Early' WHEN so.delay = 0 THEN 'On time'
             WHEN so.delay BETWEEN 1 AND 3 THEN '1 to 3 days' WHEN so.delay BETWEEN 4 AND 7 THEN '4 to 7 days'
             ELSE 'More than 7 days' END AS delay_range
    FROM so JOIN sr ON sr.order_id = so.order_id WHERE so.delay IS NOT NULL
)
SELECT customer_state, delay_range, count(DISTINCT order_id) AS total_orders,
    CAST(round(CAST(CAST(avg(score) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS avg_review_score,
    CAST(round(CAST(CAST(CAST(count(*) FILTER (WHERE score <= 2) AS DOUBLE) / count(DISTINCT order_id) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS pct_negative_reviews
FROM j GROUP BY customer_state, delay_range
