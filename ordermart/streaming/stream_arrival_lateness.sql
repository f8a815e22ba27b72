-- Arrival lateness of distinct change records per hour of arrival.
WITH u AS (
    SELECT DISTINCT update_id, changed_at, received_at FROM order_updates
), l AS (
    SELECT received_at, CAST(trunc((epoch_us(received_at) - epoch_us(changed_at)) / 1000000) AS BIGINT) AS secs FROM u
)
SELECT date_trunc('hour', received_at) AS window_start, count(*) AS records,
    count(*) FILTER (WHERE secs > 3600) AS late_records, max(secs) AS max_lateness_seconds
FROM l GROUP BY 1
