-- Sessions of each order's change records split by quiet gaps over three days.
WITH u AS (
    SELECT DISTINCT update_id, order_id, order_status, changed_at FROM order_updates
), g AS (
    SELECT *, CASE WHEN epoch_us(changed_at) - epoch_us(lag(changed_at) OVER w) > 259200000000 THEN 1 ELSE 0 END AS brk
    FROM u WINDOW w AS (PARTITION BY order_id ORDER BY changed_at, update_id)
), s AS (
    SELECT *, sum(brk) OVER (PARTITION BY order_id ORDER BY changed_at, update_id ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT order_id, min(changed_at) AS session_start, max(changed_at) AS session_end, count(DISTINCT update_id) AS changes,
    arg_max(order_status, (changed_at, update_id)) AS last_status
FROM s GROUP BY order_id, sid
