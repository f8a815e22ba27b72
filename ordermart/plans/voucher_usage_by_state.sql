-- Share of paid orders using vouchers per customer state.
WITH p AS (
    SELECT order_id, count(*) FILTER (WHERE payment_type = 'voucher') AS vouchers FROM order_payments GROUP BY order_id
), j AS (
    SELECT c.customer_state, p.vouchers
    FROM shop_orders o JOIN p ON p.order_id = o.order_id LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
)
SELECT customer_state, count(*) AS paid_orders, count(*) FILTER (WHERE vouchers > 0) AS voucher_orders,
    CAST(count(*) FILTER (WHERE vouchers > 0) AS DOUBLE) / count(*) AS voucher_share,
    avg(vouchers) FILTER (WHERE vouchers > 0) AS avg_vouchers
FROM j GROUP BY customer_state
