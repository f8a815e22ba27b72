-- Credit-card payments per number of instalments.
WITH c AS (
    SELECT order_id, TRY_CAST(trunc(CASE WHEN regexp_full_match(payment_installments, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(payment_installments AS DECIMAL(38,8)) END) AS INTEGER) AS installments, CASE WHEN regexp_full_match(payment_value, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(payment_value AS DECIMAL(38,8)) END AS v
    FROM order_payments WHERE payment_type = 'credit_card'
), t AS (
    SELECT installments, count(*) AS payments, count(DISTINCT order_id) AS orders,
        CAST(sum(v) AS DOUBLE) / nullif(count(v), 0) AS avg_value
    FROM c GROUP BY installments
)
SELECT *, CAST(payments AS DOUBLE) / sum(payments) OVER () AS payment_share FROM t
