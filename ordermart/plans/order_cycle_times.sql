-- Lower-median whole hours of each fulfilment step per purchase month.
WITH t AS (
    SELECT CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS p, CASE WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END AS a,
        CASE WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS c, CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS d
    FROM shop_orders
), st AS (
    SELECT strftime(p, '%Y-%m') AS month, date_sub('hour', p, a) AS approval_hours,
        date_sub('hour', a, c) AS carrier_hours, date_sub('hour', c, d) AS delivery_hours
    FROM t WHERE p IS NOT NULL
), med_approval_hours AS (
    SELECT month, approval_hours AS m FROM (
        SELECT month, approval_hours, row_number() OVER (PARTITION BY month ORDER BY approval_hours) AS rn,
            count(*) OVER (PARTITION BY month) AS n
        FROM st WHERE approval_hours IS NOT NULL
    ) WHERE rn = (n + 1) // 2
), med_carrier_hours AS (
    SELECT month, carrier_hours AS m FROM (
        SELECT month, carrier_hours, row_number() OVER (PARTITION BY month ORDER BY carrier_hours) AS rn,
            count(*) OVER (PARTITION BY month) AS n
        FROM st WHERE carrier_hours IS NOT NULL
    ) WHERE rn = (n + 1) // 2
), med_delivery_hours AS (
    SELECT month, delivery_hours AS m FROM (
        SELECT month, delivery_hours, row_number() OVER (PARTITION BY month ORDER BY delivery_hours) AS rn,
            count(*) OVER (PARTITION BY month) AS n
        FROM st WHERE delivery_hours IS NOT NULL
    ) WHERE rn = (n + 1) // 2
),
tot AS (
    SELECT month, count(*) AS orders, count(approval_hours) AS approved, count(carrier_hours) AS handed_over,
        count(delivery_hours) AS delivered
    FROM st GROUP BY month
)
SELECT tot.*, med_approval_hours.m AS median_approval_hours, med_carrier_hours.m AS median_carrier_hours,
    med_delivery_hours.m AS median_delivery_hours
FROM tot
LEFT JOIN med_approval_hours ON med_approval_hours.month = tot.month
LEFT JOIN med_carrier_hours ON med_carrier_hours.month = tot.month
LEFT JOIN med_delivery_hours ON med_delivery_hours.month = tot.month
