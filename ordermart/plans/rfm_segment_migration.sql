-- Persons moving between RFM segments from 2018-07-01 to 2019-01-01.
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
a AS (
    SELECT customer_unique_id,
        CAST(ntile(4) OVER (ORDER BY recency ASC NULLS FIRST, customer_unique_id ASC NULLS FIRST) AS VARCHAR) || '-' ||
        CAST(ntile(4) OVER (ORDER BY frequency ASC NULLS FIRST, customer_unique_id ASC NULLS FIRST) AS VARCHAR) || '-' ||
        CAST(ntile(4) OVER (ORDER BY monetary ASC NULLS FIRST, customer_unique_id ASC NULLS FIRST) AS VARCHAR) AS seg
    FROM (
        SELECT customer_unique_id,
            date_diff('day', CAST(max(purchase_ts) AS DATE), DATE '2018-07-01') AS recency,
            count(DISTINCT order_id) AS frequency, CAST(sum(paid) AS DOUBLE) AS monetary
        FROM so WHERE purchase_ts < TIMESTAMP '2018-07-01 00:00:00'
        GROUP BY customer_unique_id
    )
),
b AS (
    SELECT customer_unique_id,
        CAST(ntile(4) OVER (ORDER BY recency ASC NULLS FIRST, customer_unique_id ASC NULLS FIRST) AS VARCHAR) || '-' ||
        CAST(ntile(4) OVER (ORDER BY frequency ASC NULLS FIRST, customer_unique_id ASC NULLS FIRST) AS VARCHAR) || '-' ||
        CAST(ntile(4) OVER (ORDER BY monetary ASC NULLS FIRST, customer_unique_id ASC NULLS FIRST) AS VARCHAR) AS seg
    FROM (
        SELECT customer_unique_id,
            date_diff('day', CAST(max(purchase_ts) AS DATE), DATE '2019-01-01') AS recency,
            count(DISTINCT order_id) AS frequency, CAST(sum(paid) AS DOUBLE) AS monetary
        FROM so WHERE purchase_ts < TIMESTAMP '2019-01-01 00:00:00'
        GROUP BY customer_unique_id
    )
)
SELECT coalesce(a.seg, 'new') AS segment_before, b.seg AS segment_after, count(*) AS persons
FROM b LEFT JOIN a ON a.customer_unique_id IS NOT DISTINCT FROM b.customer_unique_id
GROUP BY 1, 2
