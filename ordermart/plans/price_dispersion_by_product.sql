-- Spread of each product's prices across its lines.
WITH p AS (
    SELECT product_id, CASE WHEN regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(price AS DECIMAL(38,8)) END AS price FROM order_lines
), s AS (
    SELECT product_id, count(price) AS lines, CAST(min(price) AS DOUBLE) AS min_price,
        CAST(max(price) AS DOUBLE) AS max_price, CAST(sum(price) AS DOUBLE) / count(price) AS mean_price,
        stddev_samp(CAST(price AS DOUBLE)) AS stddev_price
    FROM p WHERE price IS NOT NULL GROUP BY product_id
)
SELECT *, stddev_price / nullif(mean_price, 0) AS cv FROM s WHERE lines >= 2
