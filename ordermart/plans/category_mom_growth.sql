-- Month-over-month change of delivered revenue per category.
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
sp AS (
    SELECT p.product_id, coalesce(p.product_category_name, 'desconhecido') AS cat_local,
        coalesce(n.product_category_name_english, 'unknown') AS cat
    FROM products p
    LEFT JOIN category_names n ON n.product_category_name = p.product_category_name
),
dl AS (
    SELECT si.order_id, si.product_id, si.seller_id, si.seller_state, si.price, si.freight, sp.cat,
        so.purchase_ts, so.customer_state, so.customer_unique_id
    FROM si
    LEFT JOIN sp ON sp.product_id = si.product_id
    JOIN so ON so.order_id = si.order_id
    WHERE so.order_status = 'delivered'
),
mc AS (
    SELECT strftime(purchase_ts, '%Y-%m') AS month, cat, CAST(sum(price) AS DOUBLE) AS revenue,
        count(DISTINCT order_id) AS orders, count(*) AS items
    FROM dl WHERE purchase_ts IS NOT NULL GROUP BY 1, 2
)
SELECT a.month, a.cat AS product_category_name_english, a.revenue, b.revenue AS prev_revenue,
    (a.revenue - b.revenue) / nullif(b.revenue, 0) AS growth
FROM mc a LEFT JOIN mc b ON b.cat IS NOT DISTINCT FROM a.cat
    AND b.month = strftime(CAST(a.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
