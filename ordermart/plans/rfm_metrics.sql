-- Recency (days to 2019-01-01), frequency and monetary value per person.
WITH o AS (
    SELECT order_id, customer_id,
        CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS purchase_ts
    FROM shop_orders
), p AS (
    SELECT order_id,
        sum(CASE WHEN regexp_full_match(payment_value, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(payment_value AS DECIMAL(38,8)) END) AS paid
    FROM order_payments
    GROUP BY order_id
)
SELECT c.customer_unique_id,
    CAST(date_diff('day', CAST(max(o.purchase_ts) AS DATE), DATE '2019-01-01') AS INTEGER) AS recency,
    count(DISTINCT o.order_id) AS frequency,
    CAST(sum(p.paid) AS DOUBLE) AS monetary
FROM o
LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
LEFT JOIN p ON p.order_id = o.order_id
GROUP BY c.customer_unique_id
