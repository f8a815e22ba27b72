-- Persons of each cohort buying in each later month.
WITH dp AS (
    SELECT o.order_id, c.customer_unique_id AS person, CASE WHEN regexp_full_match(o.order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM shop_orders o JOIN shop_customers c ON c.customer_id = o.customer_id
    WHERE CASE WHEN regexp_full_match(o.order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END IS NOT NULL
), coh AS (
    SELECT person, strftime(min(ts), '%Y-%m') AS cohort, count(DISTINCT order_id) AS n FROM dp GROUP BY person
), act AS (
    SELECT DISTINCT person, strftime(ts, '%Y-%m') AS m FROM dp
), size AS (SELECT cohort, count(*) AS cohort_size FROM coh GROUP BY cohort)
SELECT coh.cohort,
    CAST((CAST(left(act.m, 4) AS INTEGER) - CAST(left(coh.cohort, 4) AS INTEGER)) * 12
        + CAST(right(act.m, 2) AS INTEGER) - CAST(right(coh.cohort, 2) AS INTEGER) AS INTEGER) AS months_since,
    count(*) AS active_persons, any_value(size.cohort_size) AS cohort_size,
    CAST(count(*) AS DOUBLE) / any_value(size.cohort_size) AS retention
FROM act JOIN coh ON coh.person = act.person JOIN size ON size.cohort = coh.cohort
GROUP BY 1, 2
