-- Raw orders with an unreadable purchase time or an unknown status.
WITH t AS (
    SELECT order_id, order_status, order_purchase_timestamp, CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS ts FROM shop_orders
)
SELECT order_id,
    CASE WHEN ts IS NULL THEN 'bad_purchase_timestamp' ELSE 'bad_status' END AS reason,
    CASE WHEN ts IS NULL THEN order_purchase_timestamp ELSE order_status END AS bad_value
FROM t
WHERE ts IS NULL OR order_status IS NULL OR order_status NOT IN ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved')
