-- Lines handed to the carrier after their shipping deadline, per seller.
WITH j AS (
    SELECT l.seller_id, CASE WHEN regexp_full_match(l.shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(l.shipping_limit_date, '%Y-%m-%d %H:%M:%S') END AS lim, CASE WHEN regexp_full_match(o.order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(o.order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS car
    FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id
), v AS (SELECT * FROM j WHERE lim IS NOT NULL AND car IS NOT NULL)
SELECT seller_id, count(*) AS lines, count(*) FILTER (WHERE car > lim) AS late_handoffs,
    CAST(count(*) FILTER (WHERE car > lim) AS DOUBLE) / count(*) AS late_share,
    avg(date_sub('hour', lim, car)) FILTER (WHERE car > lim) AS avg_hours_late
FROM v GROUP BY seller_id
