-- One row per person with current address and purchase span.
WITH rec AS (
    SELECT c.*, CASE WHEN regexp_full_match(o.order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM shop_customers c LEFT JOIN shop_orders o ON o.customer_id = c.customer_id
), cur AS (
    SELECT * FROM rec
    QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY ts DESC NULLS LAST, customer_id DESC) = 1
), agg AS (
    SELECT customer_unique_id, min(ts) AS first_purchase, max(ts) AS last_purchase,
        count(DISTINCT customer_id) AS customer_records,
        count(DISTINCT (customer_zip_code_prefix, customer_city, customer_state)) AS addresses
    FROM rec GROUP BY customer_unique_id
)
SELECT cur.customer_unique_id, cur.customer_zip_code_prefix AS zip_code_prefix, cur.customer_city AS city,
    cur.customer_state AS state, agg.first_purchase, agg.last_purchase, agg.customer_records, agg.addresses
FROM cur JOIN agg ON agg.customer_unique_id = cur.customer_unique_id
