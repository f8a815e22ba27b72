-- Persons per RFM segment within each current-address state.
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
s AS (
    SELECT customer_unique_id,
        CAST(ntile(4) OVER (ORDER BY recency ASC NULLS FIRST, customer_unique_id ASC NULLS FIRST) AS VARCHAR) || '-' ||
        CAST(ntile(4) OVER (ORDER BY frequency ASC NULLS FIRST, customer_unique_id ASC NULLS FIRST) AS VARCHAR) || '-' ||
        CAST(ntile(4) OVER (ORDER BY monetary ASC NULLS FIRST, customer_unique_id ASC NULLS FIRST) AS VARCHAR) AS seg
    FROM (
        SELECT customer_unique_id,
            date_diff('day', CAST(max(purchase_ts) AS DATE), DATE '2019-01-01') AS recency,
            count(DISTINCT order_id) AS frequency, CAST(sum(paid) AS DOUBLE) AS monetary
        FROM so 
        GROUP BY customer_unique_id
    )
), rec AS (
    SELECT c.customer_unique_id, c.customer_id, c.customer_state, CASE WHEN regexp_full_match(o.order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM shop_customers c LEFT JOIN shop_orders o ON o.customer_id = c.customer_id
), cur AS (
    SELECT customer_unique_id, customer_state FROM rec
    QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY ts DESC NULLS LAST, customer_id DESC) = 1
), j AS (
    SELECT cur.customer_state AS state, s.seg FROM s LEFT JOIN cur ON cur.customer_unique_id = s.customer_unique_id
)
SELECT state, seg AS rfm_segment, count(*) AS persons,
    CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY state) AS state_share
FROM j GROUP BY state, seg
