-- Days between consecutive purchases of repeat buyers.
WITH dp AS (
    SELECT o.order_id, c.customer_unique_id AS person, CASE WHEN regexp_full_match(o.order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM shop_orders o JOIN shop_customers c ON c.customer_id = o.customer_id
    WHERE CASE WHEN regexp_full_match(o.order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END IS NOT NULL
), coh AS (
    SELECT person, strftime(min(ts), '%Y-%m') AS cohort, count(DISTINCT order_id) AS n FROM dp GROUP BY person
), g AS (
    SELECT person, (epoch(ts) - epoch(lag(ts) OVER (PARTITION BY person ORDER BY ts, order_id))) / 86400.0 AS gap
    FROM dp
)
SELECT person AS customer_unique_id, count(*) AS orders, avg(gap) AS avg_gap_days, min(gap) AS min_gap_days,
    max(gap) AS max_gap_days
FROM g GROUP BY person HAVING count(*) >= 2
