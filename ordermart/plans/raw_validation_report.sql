-- Row, NULL, blank and unparseable counts per source column.
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE order_id IS NULL) AS nulls,
    count(*) FILTER (WHERE order_id IS NOT NULL AND regexp_full_match(order_id, '\s*')) AS blanks,
    CAST(NULL AS BIGINT) AS unparseable
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE customer_id IS NULL) AS nulls,
    count(*) FILTER (WHERE customer_id IS NOT NULL AND regexp_full_match(customer_id, '\s*')) AS blanks,
    CAST(NULL AS BIGINT) AS unparseable
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE order_status IS NULL) AS nulls,
    count(*) FILTER (WHERE order_status IS NOT NULL AND regexp_full_match(order_status, '\s*')) AS blanks,
    CAST(NULL AS BIGINT) AS unparseable
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_purchase_timestamp' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS nulls,
    count(*) FILTER (WHERE order_purchase_timestamp IS NOT NULL AND regexp_full_match(order_purchase_timestamp, '\s*')) AS blanks,
    count(*) FILTER (WHERE order_purchase_timestamp IS NOT NULL AND NOT regexp_full_match(order_purchase_timestamp, '\s*') AND CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END IS NULL) AS unparseable
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_approved_at' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE order_approved_at IS NULL) AS nulls,
    count(*) FILTER (WHERE order_approved_at IS NOT NULL AND regexp_full_match(order_approved_at, '\s*')) AS blanks,
    count(*) FILTER (WHERE order_approved_at IS NOT NULL AND NOT regexp_full_match(order_approved_at, '\s*') AND CASE WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END IS NULL) AS unparseable
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS nulls,
    count(*) FILTER (WHERE order_delivered_carrier_date IS NOT NULL AND regexp_full_match(order_delivered_carrier_date, '\s*')) AS blanks,
    count(*) FILTER (WHERE order_delivered_carrier_date IS NOT NULL AND NOT regexp_full_match(order_delivered_carrier_date, '\s*') AND CASE WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END IS NULL) AS unparseable
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_customer_date' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS nulls,
    count(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL AND regexp_full_match(order_delivered_customer_date, '\s*')) AS blanks,
    count(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL AND NOT regexp_full_match(order_delivered_customer_date, '\s*') AND CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END IS NULL) AS unparseable
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) AS nulls,
    count(*) FILTER (WHERE order_estimated_delivery_date IS NOT NULL AND regexp_full_match(order_estimated_delivery_date, '\s*')) AS blanks,
    count(*) FILTER (WHERE order_estimated_delivery_date IS NOT NULL AND NOT regexp_full_match(order_estimated_delivery_date, '\s*') AND CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END IS NULL) AS unparseable
FROM shop_orders
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_id' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE customer_id IS NULL) AS nulls,
    count(*) FILTER (WHERE customer_id IS NOT NULL AND regexp_full_match(customer_id, '\s*')) AS blanks,
    CAST(NULL AS BIGINT) AS unparseable
FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_unique_id' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE customer_unique_id IS NULL) AS nulls,
    count(*) FILTER (WHERE customer_unique_id IS NOT NULL AND regexp_full_match(customer_unique_id, '\s*')) AS blanks,
    CAST(NULL AS BIGINT) AS unparseable
FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_zip_code_prefix' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) AS nulls,
    count(*) FILTER (WHERE customer_zip_code_prefix IS NOT NULL AND regexp_full_match(customer_zip_code_prefix, '\s*')) AS blanks,
    CAST(NULL AS BIGINT) AS unparseable
FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_city' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE customer_city IS NULL) AS nulls,
    count(*) FILTER (WHERE customer_city IS NOT NULL AND regexp_full_match(customer_city, '\s*')) AS blanks,
    CAST(NULL AS BIGINT) AS unparseable
FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_state' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE customer_state IS NULL) AS nulls,
    count(*) FILTER (WHERE customer_state IS NOT NULL AND regexp_full_match(customer_state, '\s*')) AS blanks,
    CAST(NULL AS BIGINT) AS unparseable
FROM shop_customers
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE order_id IS NULL) AS nulls,
    count(*) FILTER (WHERE order_id IS NOT NULL AND regexp_full_match(order_id, '\s*')) AS blanks,
    CAST(NULL AS BIGINT) AS unparseable
FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE payment_sequential IS NULL) AS nulls,
    count(*) FILTER (WHERE payment_sequential IS NOT NULL AND regexp_full_match(payment_sequential, '\s*')) AS blanks,
    count(*) FILTER (WHERE payment_sequential IS NOT NULL AND NOT regexp_full_match(payment_sequential, '\s*') AND NOT regexp_full_match(payment_sequential, '-?[0-9]+(\.[0-9]+)?')) AS unparseable
FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE payment_type IS NULL) AS nulls,
    count(*) FILTER (WHERE payment_type IS NOT NULL AND regexp_full_match(payment_type, '\s*')) AS blanks,
    CAST(NULL AS BIGINT) AS unparseable
FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE payment_installments IS NULL) AS nulls,
    count(*) FILTER (WHERE payment_installments IS NOT NULL AND regexp_full_match(payment_installments, '\s*')) AS blanks,
    count(*) FILTER (WHERE payment_installments IS NOT NULL AND NOT regexp_full_match(payment_installments, '\s*') AND NOT regexp_full_match(payment_installments, '-?[0-9]+(\.[0-9]+)?')) AS unparseable
FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE payment_value IS NULL) AS nulls,
    count(*) FILTER (WHERE payment_value IS NOT NULL AND regexp_full_match(payment_value, '\s*')) AS blanks,
    count(*) FILTER (WHERE payment_value IS NOT NULL AND NOT regexp_full_match(payment_value, '\s*') AND NOT regexp_full_match(payment_value, '-?[0-9]+(\.[0-9]+)?')) AS unparseable
FROM order_payments
UNION ALL
SELECT 'order_lines' AS table_name, 'order_id' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE order_id IS NULL) AS nulls,
    count(*) FILTER (WHERE order_id IS NOT NULL AND regexp_full_match(order_id, '\s*')) AS blanks,
    CAST(NULL AS BIGINT) AS unparseable
FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'order_item_id' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE order_item_id IS NULL) AS nulls,
    count(*) FILTER (WHERE order_item_id IS NOT NULL AND regexp_full_match(order_item_id, '\s*')) AS blanks,
    count(*) FILTER (WHERE order_item_id IS NOT NULL AND NOT regexp_full_match(order_item_id, '\s*') AND NOT regexp_full_match(order_item_id, '-?[0-9]+(\.[0-9]+)?')) AS unparseable
FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'product_id' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE product_id IS NULL) AS nulls,
    count(*) FILTER (WHERE product_id IS NOT NULL AND regexp_full_match(product_id, '\s*')) AS blanks,
    CAST(NULL AS BIGINT) AS unparseable
FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'seller_id' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE seller_id IS NULL) AS nulls,
    count(*) FILTER (WHERE seller_id IS NOT NULL AND regexp_full_match(seller_id, '\s*')) AS blanks,
    CAST(NULL AS BIGINT) AS unparseable
FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'shipping_limit_date' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE shipping_limit_date IS NULL) AS nulls,
    count(*) FILTER (WHERE shipping_limit_date IS NOT NULL AND regexp_full_match(shipping_limit_date, '\s*')) AS blanks,
    count(*) FILTER (WHERE shipping_limit_date IS NOT NULL AND NOT regexp_full_match(shipping_limit_date, '\s*') AND CASE WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') END IS NULL) AS unparseable
FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'price' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE price IS NULL) AS nulls,
    count(*) FILTER (WHERE price IS NOT NULL AND regexp_full_match(price, '\s*')) AS blanks,
    count(*) FILTER (WHERE price IS NOT NULL AND NOT regexp_full_match(price, '\s*') AND NOT regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?')) AS unparseable
FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'freight_value' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE freight_value IS NULL) AS nulls,
    count(*) FILTER (WHERE freight_value IS NOT NULL AND regexp_full_match(freight_value, '\s*')) AS blanks,
    count(*) FILTER (WHERE freight_value IS NOT NULL AND NOT regexp_full_match(freight_value, '\s*') AND NOT regexp_full_match(freight_value, '-?[0-9]+(\.[0-9]+)?')) AS unparseable
FROM order_lines
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE seller_id IS NULL) AS nulls,
    count(*) FILTER (WHERE seller_id IS NOT NULL AND regexp_full_match(seller_id, '\s*')) AS blanks,
    CAST(NULL AS BIGINT) AS unparseable
FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE seller_zip_code_prefix IS NULL) AS nulls,
    count(*) FILTER (WHERE seller_zip_code_prefix IS NOT NULL AND regexp_full_match(seller_zip_code_prefix, '\s*')) AS blanks,
    CAST(NULL AS BIGINT) AS unparseable
FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_city' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE seller_city IS NULL) AS nulls,
    count(*) FILTER (WHERE seller_city IS NOT NULL AND regexp_full_match(seller_city, '\s*')) AS blanks,
    CAST(NULL AS BIGINT) AS unparseable
FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_state' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE seller_state IS NULL) AS nulls,
    count(*) FILTER (WHERE seller_state IS NOT NULL AND regexp_full_match(seller_state, '\s*')) AS blanks,
    CAST(NULL AS BIGINT) AS unparseable
FROM sellers
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE product_id IS NULL) AS nulls,
    count(*) FILTER (WHERE product_id IS NOT NULL AND regexp_full_match(product_id, '\s*')) AS blanks,
    CAST(NULL AS BIGINT) AS unparseable
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_category_name' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE product_category_name IS NULL) AS nulls,
    count(*) FILTER (WHERE product_category_name IS NOT NULL AND regexp_full_match(product_category_name, '\s*')) AS blanks,
    CAST(NULL AS BIGINT) AS unparseable
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name_lenght' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE product_name_lenght IS NULL) AS nulls,
    count(*) FILTER (WHERE product_name_lenght IS NOT NULL AND regexp_full_match(product_name_lenght, '\s*')) AS blanks,
    count(*) FILTER (WHERE product_name_lenght IS NOT NULL AND NOT regexp_full_match(product_name_lenght, '\s*') AND NOT regexp_full_match(product_name_lenght, '-?[0-9]+(\.[0-9]+)?')) AS unparseable
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_description_lenght' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE product_description_lenght IS NULL) AS nulls,
    count(*) FILTER (WHERE product_description_lenght IS NOT NULL AND regexp_full_match(product_description_lenght, '\s*')) AS blanks,
    count(*) FILTER (WHERE product_description_lenght IS NOT NULL AND NOT regexp_full_match(product_description_lenght, '\s*') AND NOT regexp_full_match(product_description_lenght, '-?[0-9]+(\.[0-9]+)?')) AS unparseable
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE product_photos_qty IS NULL) AS nulls,
    count(*) FILTER (WHERE product_photos_qty IS NOT NULL AND regexp_full_match(product_photos_qty, '\s*')) AS blanks,
    count(*) FILTER (WHERE product_photos_qty IS NOT NULL AND NOT regexp_full_match(product_photos_qty, '\s*') AND NOT regexp_full_match(product_photos_qty, '-?[0-9]+(\.[0-9]+)?')) AS unparseable
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE product_weight_g IS NULL) AS nulls,
    count(*) FILTER (WHERE product_weight_g IS NOT NULL AND regexp_full_match(product_weight_g, '\s*')) AS blanks,
    count(*) FILTER (WHERE product_weight_g IS NOT NULL AND NOT regexp_full_match(product_weight_g, '\s*') AND NOT regexp_full_match(product_weight_g, '-?[0-9]+(\.[0-9]+)?')) AS unparseable
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_length_cm' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE product_length_cm IS NULL) AS nulls,
    count(*) FILTER (WHERE product_length_cm IS NOT NULL AND regexp_full_match(product_length_cm, '\s*')) AS blanks,
    count(*) FILTER (WHERE product_length_cm IS NOT NULL AND NOT regexp_full_match(product_length_cm, '\s*') AND NOT regexp_full_match(product_length_cm, '-?[0-9]+(\.[0-9]+)?')) AS unparseable
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_height_cm' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE product_height_cm IS NULL) AS nulls,
    count(*) FILTER (WHERE product_height_cm IS NOT NULL AND regexp_full_match(product_height_cm, '\s*')) AS blanks,
    count(*) FILTER (WHERE product_height_cm IS NOT NULL AND NOT regexp_full_match(product_height_cm, '\s*') AND NOT regexp_full_match(product_height_cm, '-?[0-9]+(\.[0-9]+)?')) AS unparseable
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_width_cm' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE product_width_cm IS NULL) AS nulls,
    count(*) FILTER (WHERE product_width_cm IS NOT NULL AND regexp_full_match(product_width_cm, '\s*')) AS blanks,
    count(*) FILTER (WHERE product_width_cm IS NOT NULL AND NOT regexp_full_match(product_width_cm, '\s*') AND NOT regexp_full_match(product_width_cm, '-?[0-9]+(\.[0-9]+)?')) AS unparseable
FROM products
UNION ALL
SELECT 'category_names' AS table_name, 'product_category_name' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE product_category_name IS NULL) AS nulls,
    count(*) FILTER (WHERE product_category_name IS NOT NULL AND regexp_full_match(product_category_name, '\s*')) AS blanks,
    CAST(NULL AS BIGINT) AS unparseable
FROM category_names
UNION ALL
SELECT 'category_names' AS table_name, 'product_category_name_english' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE product_category_name_english IS NULL) AS nulls,
    count(*) FILTER (WHERE product_category_name_english IS NOT NULL AND regexp_full_match(product_category_name_english, '\s*')) AS blanks,
    CAST(NULL AS BIGINT) AS unparseable
FROM category_names
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE review_id IS NULL) AS nulls,
    count(*) FILTER (WHERE review_id IS NOT NULL AND regexp_full_match(review_id, '\s*')) AS blanks,
    CAST(NULL AS BIGINT) AS unparseable
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE order_id IS NULL) AS nulls,
    count(*) FILTER (WHERE order_id IS NOT NULL AND regexp_full_match(order_id, '\s*')) AS blanks,
    CAST(NULL AS BIGINT) AS unparseable
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE review_score IS NULL) AS nulls,
    count(*) FILTER (WHERE review_score IS NOT NULL AND regexp_full_match(review_score, '\s*')) AS blanks,
    count(*) FILTER (WHERE review_score IS NOT NULL AND NOT regexp_full_match(review_score, '\s*') AND NOT regexp_full_match(review_score, '-?[0-9]+(\.[0-9]+)?')) AS unparseable
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_title' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE review_comment_title IS NULL) AS nulls,
    count(*) FILTER (WHERE review_comment_title IS NOT NULL AND regexp_full_match(review_comment_title, '\s*')) AS blanks,
    CAST(NULL AS BIGINT) AS unparseable
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_message' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE review_comment_message IS NULL) AS nulls,
    count(*) FILTER (WHERE review_comment_message IS NOT NULL AND regexp_full_match(review_comment_message, '\s*')) AS blanks,
    CAST(NULL AS BIGINT) AS unparseable
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE review_creation_date IS NULL) AS nulls,
    count(*) FILTER (WHERE review_creation_date IS NOT NULL AND regexp_full_match(review_creation_date, '\s*')) AS blanks,
    count(*) FILTER (WHERE review_creation_date IS NOT NULL AND NOT regexp_full_match(review_creation_date, '\s*') AND CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') END IS NULL) AS unparseable
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE review_answer_timestamp IS NULL) AS nulls,
    count(*) FILTER (WHERE review_answer_timestamp IS NOT NULL AND regexp_full_match(review_answer_timestamp, '\s*')) AS blanks,
    count(*) FILTER (WHERE review_answer_timestamp IS NOT NULL AND NOT regexp_full_match(review_answer_timestamp, '\s*') AND CASE WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') END IS NULL) AS unparseable
FROM order_reviews
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) AS nulls,
    count(*) FILTER (WHERE geolocation_zip_code_prefix IS NOT NULL AND regexp_full_match(geolocation_zip_code_prefix, '\s*')) AS blanks,
    CAST(NULL AS BIGINT) AS unparseable
FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lat' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE geolocation_lat IS NULL) AS nulls,
    count(*) FILTER (WHERE geolocation_lat IS NOT NULL AND regexp_full_match(geolocation_lat, '\s*')) AS blanks,
    count(*) FILTER (WHERE geolocation_lat IS NOT NULL AND NOT regexp_full_match(geolocation_lat, '\s*') AND NOT regexp_full_match(geolocation_lat, '-?[0-9]+(\.[0-9]+)?')) AS unparseable
FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lng' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE geolocation_lng IS NULL) AS nulls,
    count(*) FILTER (WHERE geolocation_lng IS NOT NULL AND regexp_full_match(geolocation_lng, '\s*')) AS blanks,
    count(*) FILTER (WHERE geolocation_lng IS NOT NULL AND NOT regexp_full_match(geolocation_lng, '\s*') AND NOT regexp_full_match(geolocation_lng, '-?[0-9]+(\.[0-9]+)?')) AS unparseable
FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE geolocation_city IS NULL) AS nulls,
    count(*) FILTER (WHERE geolocation_city IS NOT NULL AND regexp_full_match(geolocation_city, '\s*')) AS blanks,
    CAST(NULL AS BIGINT) AS unparseable
FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE geolocation_state IS NULL) AS nulls,
    count(*) FILTER (WHERE geolocation_state IS NOT NULL AND regexp_full_match(geolocation_state, '\s*')) AS blanks,
    CAST(NULL AS BIGINT) AS unparseable
FROM geolocation
