-- Validity interval of every distinct change record.
WITH u AS (
    SELECT DISTINCT update_id, order_id, order_status, changed_at FROM order_updates
)
SELECT update_id, order_id, order_status,
    CAST(row_number() OVER w AS INTEGER) AS version,
    changed_at AS valid_from,
    lead(changed_at) OVER w AS valid_to,
    lead(update_id) OVER w IS NULL AS is_current
FROM u
WINDOW w AS (PARTITION BY order_id ORDER BY changed_at, update_id)
