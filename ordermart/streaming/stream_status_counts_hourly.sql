-- Distinct change records per hour of change time and normalised status.
SELECT date_trunc('hour', changed_at) AS window_start,
    lower(regexp_replace(order_status, '^\s+|\s+$', '', 'g')) AS status,
    count(DISTINCT update_id) AS changes
FROM order_updates GROUP BY 1, 2
