-- Row counts of the three gold tables.
SELECT 'sales_by_category' AS table_name, (SELECT count(*) FROM (WITH items AS (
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
FROM agg)) AS row_count
UNION ALL
SELECT 'delivery_performance' AS table_name, (SELECT count(*) FROM (WITH o AS (
    SELECT order_id,
        CAST(date_diff('day',
            CAST(CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                      THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS DATE),
            CAST(CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                      THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS DATE))
            AS INTEGER) AS delay
    FROM shop_orders
), rows AS (
    SELECT DISTINCT l.order_id, s.seller_state, o.delay, coalesce(o.delay > 0, false) AS is_late
    FROM order_lines l
    LEFT JOIN sellers s ON s.seller_id = l.seller_id
    JOIN o ON o.order_id = l.order_id
), agg AS (
    SELECT seller_state,
        count(DISTINCT order_id) AS total_orders,
        count(*) FILTER (WHERE NOT is_late) AS on_time_orders,
        count(*) FILTER (WHERE is_late) AS late_orders,
        avg(delay) AS avg_delay_days,
        max(delay) AS max_delay_days
    FROM rows
    GROUP BY seller_state
), rated AS (
    SELECT *,
        CAST(round(CAST(CAST(CAST(on_time_orders AS DOUBLE) / total_orders AS VARCHAR) AS DECIMAL(38,20)), 2)
             AS DOUBLE) AS on_time_rate
    FROM agg
)
SELECT *, CAST(rank() OVER (ORDER BY on_time_rate DESC NULLS LAST) AS INTEGER) AS performance_rank
FROM rated)) AS row_count
UNION ALL
SELECT 'seller_scorecard' AS table_name, (SELECT count(*) FROM (WITH o AS (
    SELECT order_id, order_status,
        coalesce(date_diff('day',
            CAST(CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                      THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS DATE),
            CAST(CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                      THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS DATE)) > 0,
            false) AS is_late
    FROM shop_orders
), i AS (
    SELECT l.order_id, l.seller_id, s.seller_state,
        CASE WHEN regexp_full_match(l.price, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(l.price AS DECIMAL(38,8)) END AS price
    FROM order_lines l
    LEFT JOIN sellers s ON s.seller_id = l.seller_id
    WHERE l.seller_id IS NOT NULL
), r AS (
    SELECT order_id,
        CASE WHEN regexp_full_match(review_score, '-?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(trunc(TRY_CAST(review_score AS DECIMAL(38,8))) AS INTEGER) END AS score
    FROM order_reviews
), elig AS (
    SELECT i.seller_id, i.seller_state
    FROM o JOIN i ON i.order_id = o.order_id
    WHERE o.order_status = 'delivered'
    GROUP BY i.seller_id, i.seller_state
    HAVING count(DISTINCT i.order_id) >= 20
), pairs AS (
    SELECT DISTINCT order_id, seller_id FROM i WHERE seller_id IN (SELECT seller_id FROM elig)
), punct AS (
    SELECT p.seller_id,
        CAST(round(CAST(CAST(CAST(count(*) FILTER (WHERE NOT o.is_late) AS DOUBLE) / count(DISTINCT p.order_id)
             AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS on_time_rate
    FROM pairs p JOIN o ON o.order_id = p.order_id
    GROUP BY p.seller_id
), earn AS (
    SELECT p.seller_id, count(DISTINCT p.order_id) AS total_orders,
        CAST(round(CAST(CAST(CAST(sum(i.price) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS total_revenue
    FROM pairs p JOIN i ON i.order_id = p.order_id AND i.seller_id = p.seller_id
    GROUP BY p.seller_id
), rating AS (
    SELECT p.seller_id,
        CAST(round(CAST(CAST(avg(r.score) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS avg_review_score
    FROM pairs p JOIN r ON r.order_id = p.order_id
    GROUP BY p.seller_id
), card AS (
    SELECT e.seller_id, e.seller_state, earn.total_orders, earn.total_revenue, rating.avg_review_score,
        punct.on_time_rate,
        CAST(round(CAST(CAST(1.0 - punct.on_time_rate AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS late_order_pct
    FROM elig e
    JOIN earn ON earn.seller_id = e.seller_id
    JOIN rating ON rating.seller_id = e.seller_id
    JOIN punct ON punct.seller_id = e.seller_id
)
SELECT *,
    CASE WHEN avg_review_score >= 4.5 AND on_time_rate >= 0.9 THEN 'top'
         WHEN avg_review_score < 3.5 OR on_time_rate < 0.7 THEN 'at risk'
         ELSE 'regular' END AS seller_tier
FROM card)) AS row_count
