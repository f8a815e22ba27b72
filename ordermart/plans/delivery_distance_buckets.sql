-- Lateness by seller-to-customer distance band.
WITH so AS (
    SELECT o.order_id, o.customer_id, c.customer_unique_id, c.customer_state, o.order_status, o.purchase_ts,
        p.paid, o.delay, coalesce(o.delay > 0, false) AS is_late
    FROM (
        SELECT order_id, customer_id, order_status,
            CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS purchase_ts,
            CAST(date_diff('day', CAST(CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS DATE),
                CAST(CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS DATE)) AS INTEGER) AS delay
        FROM shop_orders
    ) o
    LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
    LEFT JOIN (
        SELECT order_id, sum(CASE WHEN regexp_full_match(payment_value, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(payment_value AS DECIMAL(38,8)) END) AS paid FROM order_payments GROUP BY order_id
    ) p ON p.order_id = o.order_id
),
cen AS (
    SELECT z, avg(CASE WHEN regexp_full_match(geolocation_lat, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(geolocation_lat AS DOUBLE) END) AS lat,
        avg(CASE WHEN regexp_full_match(geolocation_lng, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(geolocation_lng AS DOUBLE) END) AS lng
    FROM (SELECT DISTINCT geolocation_zip_code_prefix AS z, geolocation_lat, geolocation_lng, geolocation_city,
              geolocation_state FROM geolocation)
    GROUP BY z
), pairs AS (
    SELECT DISTINCT l.order_id, l.seller_id FROM order_lines l JOIN so ON so.order_id = l.order_id
), x AS (
    SELECT p.order_id, so.delay, so.is_late, sc.lat AS slat, sc.lng AS slng, cc.lat AS clat, cc.lng AS clng
    FROM pairs p JOIN so ON so.order_id = p.order_id
    LEFT JOIN shop_customers c ON c.customer_id = so.customer_id
    LEFT JOIN sellers s ON s.seller_id = p.seller_id
    LEFT JOIN cen sc ON sc.z = s.seller_zip_code_prefix
    LEFT JOIN cen cc ON cc.z = c.customer_zip_code_prefix
), k AS (
    SELECT *, 2 * 6371.0 * asin(sqrt(pow(sin((radians(clat) - radians(slat)) / 2), 2)
        + cos(radians(slat)) * cos(radians(clat)) * pow(sin((radians(clng) - radians(slng)) / 2), 2))) AS km
    FROM x
)
SELECT CASE WHEN km IS NULL THEN 'unknown' WHEN km >= 2000 THEN '>=2000' WHEN km >= 1000 THEN '1000-2000'
            WHEN km >= 500 THEN '500-1000' WHEN km >= 100 THEN '100-500' ELSE '<100' END AS distance_band,
    count(*) AS pairs, count(*) FILTER (WHERE is_late) AS late_pairs,
    CAST(count(*) FILTER (WHERE is_late) AS DOUBLE) / count(*) AS late_rate, avg(delay) AS avg_delay_days
FROM k GROUP BY 1
