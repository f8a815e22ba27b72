-- Orders whose last change record says 'shipped' and lies over 14 days before the latest change of all.
WITH last AS (
    SELECT order_id, update_id, order_status, changed_at FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
), clock AS (
    SELECT max(changed_at) AS now FROM order_updates
)
SELECT order_id, update_id, changed_at AS shipped_at,
    CAST((epoch_us(now) - epoch_us(changed_at)) // 86400000000 AS INTEGER) AS days_waiting
FROM last, clock
WHERE order_status = 'shipped' AND epoch_us(now) - epoch_us(changed_at) > 1209600000000
