-- Rows whose reference finds no match, per relationship.
SELECT 'line_order' AS check_name, count(*) AS child_rows,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)) AS orphan_rows
FROM order_lines c 
UNION ALL
SELECT 'line_product' AS check_name, count(*) AS child_rows,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)) AS orphan_rows
FROM order_lines c 
UNION ALL
SELECT 'line_seller' AS check_name, count(*) AS child_rows,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM sellers p WHERE p.seller_id = c.seller_id)) AS orphan_rows
FROM order_lines c 
UNION ALL
SELECT 'order_customer' AS check_name, count(*) AS child_rows,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shop_customers p WHERE p.customer_id = c.customer_id)) AS orphan_rows
FROM shop_orders c 
UNION ALL
SELECT 'payment_order' AS check_name, count(*) AS child_rows,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)) AS orphan_rows
FROM order_payments c 
UNION ALL
SELECT 'review_order' AS check_name, count(*) AS child_rows,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)) AS orphan_rows
FROM order_reviews c 
UNION ALL
SELECT 'product_category' AS check_name, count(*) AS child_rows,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM category_names p WHERE p.product_category_name = c.product_category_name)) AS orphan_rows
FROM products c WHERE c.product_category_name IS NOT NULL
UNION ALL
SELECT 'order_without_line' AS check_name, count(*) AS child_rows,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM order_lines p WHERE p.order_id = c.order_id)) AS orphan_rows
FROM shop_orders c 
UNION ALL
SELECT 'order_without_payment' AS check_name, count(*) AS child_rows,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM order_payments p WHERE p.order_id = c.order_id)) AS orphan_rows
FROM shop_orders c 
UNION ALL
SELECT 'order_without_review' AS check_name, count(*) AS child_rows,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM order_reviews p WHERE p.order_id = c.order_id)) AS orphan_rows
FROM shop_orders c
