-- Rows of each table with personal data before and after persons without a recent purchase are removed.
WITH bought AS (
    SELECT c.customer_unique_id,
        CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END < TIMESTAMP '2017-04-01' AS old
    FROM shop_orders JOIN shop_customers c USING (customer_id)
), expired AS (
    SELECT customer_unique_id FROM bought WHERE customer_unique_id IS NOT NULL
    GROUP BY 1 HAVING bool_and(coalesce(old, false))
), gone AS (
    SELECT DISTINCT order_id FROM shop_orders JOIN shop_customers USING (customer_id)
    WHERE customer_unique_id IN (FROM expired) AND order_id IS NOT NULL
), counts AS (
    SELECT 'shop_customers' AS table_name, customer_unique_id IN (FROM expired) AS removed FROM shop_customers
    UNION ALL SELECT 'shop_orders', order_id IN (FROM gone) FROM shop_orders
    UNION ALL SELECT 'order_lines', order_id IN (FROM gone) FROM order_lines
    UNION ALL SELECT 'order_payments', order_id IN (FROM gone) FROM order_payments
    UNION ALL SELECT 'order_reviews', order_id IN (FROM gone) FROM order_reviews
    UNION ALL SELECT 'order_updates', order_id IN (FROM gone) FROM order_updates
)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (removed) AS rows_removed,
    count(*) - count(*) FILTER (removed) AS rows_left
FROM counts GROUP BY table_name
