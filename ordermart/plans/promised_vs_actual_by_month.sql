-- Promised against actual delivery days per purchase month.
WITH o AS (
    SELECT CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS p, CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS e,
        CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS d
    FROM shop_orders WHERE order_status = 'delivered'
), v AS (SELECT * FROM o WHERE p IS NOT NULL AND e IS NOT NULL AND d IS NOT NULL)
SELECT strftime(p, '%Y-%m') AS month, count(*) AS orders,
    avg(date_diff('day', CAST(p AS DATE), CAST(e AS DATE))) AS avg_promised_days,
    avg(date_diff('day', CAST(p AS DATE), CAST(d AS DATE))) AS avg_actual_days,
    count(*) FILTER (WHERE CAST(d AS DATE) > CAST(e AS DATE)) AS late_orders,
    CAST(count(*) FILTER (WHERE CAST(d AS DATE) > CAST(e AS DATE)) AS DOUBLE) / count(*) AS late_rate
FROM v GROUP BY 1
