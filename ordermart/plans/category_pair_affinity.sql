-- Support, confidence and lift for ordered pairs of categories bought in the same order.
WITH sp AS (
    SELECT p.product_id, coalesce(p.product_category_name, 'desconhecido') AS cat_local,
        coalesce(n.product_category_name_english, 'unknown') AS cat
    FROM products p
    LEFT JOIN category_names n ON n.product_category_name = p.product_category_name
), oc AS (
    SELECT DISTINCT l.order_id, sp.cat FROM order_lines l JOIN sp ON sp.product_id = l.product_id
), n AS (SELECT count(DISTINCT order_id) AS total FROM oc),
co AS (SELECT cat, count(*) AS orders FROM oc GROUP BY cat),
pairs AS (
    SELECT a.cat AS category_a, b.cat AS category_b, count(*) AS pair_orders
    FROM oc a JOIN oc b ON a.order_id = b.order_id AND a.cat <> b.cat
    GROUP BY 1, 2
)
SELECT p.category_a, p.category_b, p.pair_orders,
    CAST(p.pair_orders AS DOUBLE) / n.total AS support,
    CAST(p.pair_orders AS DOUBLE) / ca.orders AS confidence,
    (CAST(p.pair_orders AS DOUBLE) / ca.orders) / (CAST(cb.orders AS DOUBLE) / n.total) AS lift
FROM pairs p CROSS JOIN n
JOIN co ca ON ca.cat = p.category_a
JOIN co cb ON cb.cat = p.category_b
