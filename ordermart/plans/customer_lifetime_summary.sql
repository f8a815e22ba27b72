-- Per person: purchase span, orders, spend, ticket and favourite category.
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
sp AS (
    SELECT p.product_id, coalesce(p.product_category_name, 'desconhecido') AS cat_local,
        coalesce(n.product_category_name_english, 'unknown') AS cat
    FROM products p
    LEFT JOIN category_names n ON n.product_category_name = p.product_category_name
), t AS (
    SELECT customer_unique_id, min(purchase_ts) AS first_purchase, max(purchase_ts) AS last_purchase,
        count(DISTINCT order_id) AS orders, CAST(sum(paid) AS DOUBLE) AS spend
    FROM so GROUP BY customer_unique_id
), fav AS (
    SELECT customer_unique_id, cat FROM (
        SELECT so.customer_unique_id, sp.cat, count(*) AS n
        FROM order_lines l JOIN so ON so.order_id = l.order_id JOIN sp ON sp.product_id = l.product_id
        GROUP BY so.customer_unique_id, sp.cat
    ) QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY n DESC, cat) = 1
)
SELECT t.customer_unique_id, t.first_purchase, t.last_purchase, t.orders, t.spend,
    t.spend / t.orders AS avg_ticket, fav.cat AS favourite_category
FROM t LEFT JOIN fav ON fav.customer_unique_id IS NOT DISTINCT FROM t.customer_unique_id
