-- One typed row per order line with the seller's location.
SELECT l.order_id,
    CASE WHEN regexp_full_match(l.order_item_id, '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(trunc(TRY_CAST(l.order_item_id AS DECIMAL(38,8))) AS INTEGER) END AS order_item_id,
    l.product_id,
    CASE WHEN regexp_full_match(l.price, '-?[0-9]+(\.[0-9]+)?')
         THEN CAST(TRY_CAST(l.price AS DECIMAL(38,8)) AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(l.freight_value, '-?[0-9]+(\.[0-9]+)?')
         THEN CAST(TRY_CAST(l.freight_value AS DECIMAL(38,8)) AS DOUBLE) END AS freight_value,
    l.seller_id, s.seller_city, s.seller_state, s.seller_zip_code_prefix
FROM order_lines l
LEFT JOIN sellers s ON s.seller_id = l.seller_id
