-- Row counts of the four silver tables: one row per order, line, product and review.
SELECT 'orders' AS table_name, count(*) AS row_count FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, count(*) AS row_count FROM order_lines
UNION ALL
SELECT 'products' AS table_name, count(*) AS row_count FROM products
UNION ALL
SELECT 'reviews' AS table_name, count(*) AS row_count FROM order_reviews
