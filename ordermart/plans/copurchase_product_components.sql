-- Co-purchase components: every product labelled with the smallest product reachable through shared orders.
WITH RECURSIVE inc AS (
    SELECT DISTINCT order_id, product_id FROM order_lines
), links AS (
    SELECT DISTINCT a.product_id AS src, b.product_id AS dst
    FROM inc a JOIN inc b ON a.order_id = b.order_id
), reach(node, source) AS (
    SELECT product_id, product_id FROM (SELECT DISTINCT product_id FROM inc)
    UNION
    SELECT l.dst, r.source FROM reach r JOIN links l ON l.src = r.node
), labelled AS (
    SELECT node, min(source) AS component_id FROM reach GROUP BY node
)
SELECT node AS product_id, component_id,
    count(*) OVER (PARTITION BY component_id) AS component_size
FROM labelled
