-- Silver orders over the orders merged with the change feed: the newest change of an order wins.
WITH u AS (
    SELECT DISTINCT * FROM order_updates 
), w AS (
    SELECT * FROM u
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
), merged AS (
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
    SELECT order_id, customer_id, order_status,
        CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS purchase_ts,
        CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS delivered_ts,
        CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS estimated_ts
    FROM merged
), p AS (
    SELECT order_id,
        sum(CASE WHEN regexp_full_match(payment_value, '-?[0-9]+(\.[0-9]+)?')
                 THEN TRY_CAST(payment_value AS DECIMAL(38,8)) END) AS total,
        max(CASE WHEN regexp_full_match(payment_installments, '-?[0-9]+(\.[0-9]+)?')
                 THEN TRY_CAST(trunc(TRY_CAST(payment_installments AS DECIMAL(38,8))) AS INTEGER) END) AS max_inst,
        '[' || coalesce(string_agg(DISTINCT payment_type, ', ' ORDER BY payment_type), '') || ']' AS types
    FROM order_payments
    GROUP BY order_id
), d AS (
    SELECT o.*, CAST(date_diff('day', CAST(estimated_ts AS DATE), CAST(delivered_ts AS DATE)) AS INTEGER) AS delay
    FROM o
)
SELECT d.order_id, c.customer_unique_id, c.customer_state, d.order_status,
    d.purchase_ts AS order_purchase_timestamp,
    CAST(p.total AS DOUBLE) AS total_payment_value,
    p.max_inst AS max_installments,
    p.types AS payment_types_used,
    d.delay AS delivery_delay_days,
    coalesce(d.delay > 0, false) AS is_late
FROM d
LEFT JOIN shop_customers c ON c.customer_id = d.customer_id
LEFT JOIN p ON p.order_id = d.order_id
