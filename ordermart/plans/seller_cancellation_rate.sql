-- Orders per seller that ended canceled or unavailable.
WITH pairs AS (
    SELECT DISTINCT l.seller_id, l.order_id, o.order_status
    FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id
)
SELECT seller_id, count(*) AS orders,
    count(*) FILTER (WHERE order_status IN ('canceled', 'unavailable')) AS unfulfilled_orders,
    CAST(count(*) FILTER (WHERE order_status IN ('canceled', 'unavailable')) AS DOUBLE) / count(*) AS unfulfilled_rate
FROM pairs GROUP BY seller_id
