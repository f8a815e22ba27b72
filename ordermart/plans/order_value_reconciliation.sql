-- Charged against paid per order.
WITH i AS (
    SELECT order_id, sum(coalesce(CASE WHEN regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(price AS DECIMAL(38,8)) END, 0) + coalesce(CASE WHEN regexp_full_match(freight_value, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(freight_value AS DECIMAL(38,8)) END, 0)) AS items
    FROM order_lines GROUP BY order_id
), p AS (
    SELECT order_id, sum(CASE WHEN regexp_full_match(payment_value, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(payment_value AS DECIMAL(38,8)) END) AS paid, true AS has_payment FROM order_payments GROUP BY order_id
)
SELECT o.order_id, CAST(i.items AS DOUBLE) AS items_total, CAST(p.paid AS DOUBLE) AS paid_total,
    CAST(p.paid - i.items AS DOUBLE) AS difference,
    CASE WHEN i.items IS NULL THEN 'no_items' WHEN p.has_payment IS NULL THEN 'no_payment'
         WHEN abs(p.paid - i.items) <= 0.01 THEN 'match' WHEN p.paid - i.items > 0 THEN 'overpaid'
         ELSE 'underpaid' END AS outcome
FROM shop_orders o
LEFT JOIN i ON i.order_id = o.order_id
LEFT JOIN p ON p.order_id = o.order_id
