-- Headline figures per purchase month.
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
),
sr AS (
    SELECT review_id, order_id, TRY_CAST(trunc(CASE WHEN regexp_full_match(review_score, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(review_score AS DECIMAL(38,8)) END) AS INTEGER) AS score, review_comment_message AS message,
        CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') END AS created, CASE WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') END AS answered
    FROM order_reviews
), iv AS (
    SELECT order_id, sum(price) AS v FROM si GROUP BY order_id
), rv AS (
    SELECT order_id, sum(score) AS s, count(score) AS n FROM sr GROUP BY order_id
)
SELECT strftime(so.purchase_ts, '%Y-%m') AS month, count(DISTINCT so.order_id) AS orders,
    count(*) FILTER (WHERE so.order_status = 'delivered') AS delivered_orders,
    CAST(sum(iv.v) AS DOUBLE) AS item_value,
    count(*) FILTER (WHERE so.is_late) AS late_orders,
    CAST(sum(rv.s) AS DOUBLE) / nullif(sum(rv.n), 0) AS avg_review_score
FROM so LEFT JOIN iv ON iv.order_id = so.order_id LEFT JOIN rv ON rv.order_id = so.order_id
WHERE so.purchase_ts IS NOT NULL
GROUP BY 1
