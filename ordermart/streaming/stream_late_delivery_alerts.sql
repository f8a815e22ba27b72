-- One alert per distinct record reporting a late delivery.
SELECT DISTINCT update_id, order_id,
    CAST(date_diff('day', CAST(CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS DATE),
        CAST(CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS DATE)) AS INTEGER) AS delay_days,
    changed_at
FROM order_updates
WHERE order_status = 'delivered'
  AND date_diff('day', CAST(CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS DATE),
        CAST(CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS DATE)) > 0
