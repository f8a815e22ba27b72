-- One row per bronze table: rows read from the source and rows stored.
SELECT 'tbl_shop_orders' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM shop_orders
UNION ALL
SELECT 'tbl_shop_customers' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM shop_customers
UNION ALL
SELECT 'tbl_order_payments' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM order_payments
UNION ALL
SELECT 'tbl_order_lines' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM order_lines
UNION ALL
SELECT 'tbl_sellers' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM sellers
UNION ALL
SELECT 'tbl_products' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM products
UNION ALL
SELECT 'tbl_category_names' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM category_names
UNION ALL
SELECT 'tbl_order_reviews' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM order_reviews
UNION ALL
SELECT 'tbl_geolocation' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM geolocation
