-- Share of persons who order again, per first-purchase month.
WITH dp AS (
    SELECT o.order_id, c.customer_unique_id AS person, CASE WHEN regexp_full_match(o.order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM shop_orders o JOIN shop_customers c ON c.customer_id = o.customer_id
    WHERE CASE WHEN regexp_full_match(o.order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END IS NOT NULL
), coh AS (
    SELECT person, strftime(min(ts), '%Y-%m') AS cohort, count(DISTINCT order_id) AS n FROM dp GROUP BY person
)
SELECT cohort, count(*) AS persons, count(*) FILTER (WHERE n >= 2) AS repeaters,
    CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS repeat_rate
FROM coh GROUP BY cohort
