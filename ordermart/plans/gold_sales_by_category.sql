-- Delivered revenue, orders and items per English category, ranked by revenue.
WITH items AS (
    SELECT order_id, product_id,
        CASE WHEN regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(price AS DECIMAL(38,8)) END AS price
    FROM order_lines
), prod AS (
    SELECT p.product_id, coalesce(n.product_category_name_english, 'unknown') AS cat
    FROM products p
    LEFT JOIN category_names n ON n.product_category_name = p.product_category_name
), lines AS (
    SELECT i.order_id, i.price, prod.cat
    FROM items i
    LEFT JOIN prod ON prod.product_id = i.product_id
    JOIN shop_orders o ON o.order_id = i.order_id
    WHERE o.order_status = 'delivered'
), agg AS (
    SELECT cat AS product_category_name_english,
        CAST(sum(price) AS DOUBLE) AS total_revenue,
        count(DISTINCT order_id) AS total_orders,
        count(*) AS total_items_sold,
        CAST(sum(price) AS DOUBLE) / nullif(count(DISTINCT order_id), 0) AS avg_order_ticket,
        CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) AS avg_item_price
    FROM lines
    GROUP BY cat
)
SELECT *,
    CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST, avg_order_ticket DESC NULLS LAST) AS INTEGER)
        AS revenue_rank
FROM agg
