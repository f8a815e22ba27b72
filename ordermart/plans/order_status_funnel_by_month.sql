-- Order counts and shares per raw status and purchase month.
WITH o AS (
    SELECT strftime(CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END, '%Y-%m') AS month, order_status FROM shop_orders
)
SELECT month, order_status, count(*) AS orders,
    CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY month) AS month_share
FROM o WHERE month IS NOT NULL GROUP BY month, order_status
