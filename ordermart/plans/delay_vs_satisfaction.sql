-- Review score and negative share per delivery delay range.
WITH o AS (
    SELECT order_id,
        CAST(date_diff('day',
            CAST(CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                      THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS DATE),
            CAST(CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                      THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS DATE))
            AS INTEGER) AS delay
    FROM shop_orders
), r AS (
    SELECT order_id,
        CASE WHEN regexp_full_match(review_score, '-?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(trunc(TRY_CAST(review_score AS DECIMAL(38,8))) AS INTEGER) END AS score
    FROM order_reviews
), j AS (
    SELECT o.order_id, r.score,
        CASE WHEN o.delay < 0 THEN 'Early' WHEN o.delay = 0 THEN 'On time'
             WHEN o.delay BETWEEN 1 AND 3 THEN '1 to 3 days' WHEN o.delay BETWEEN 4 AND 7 THEN '4 to 7 days'
             ELSE 'More than 7 days' END AS delay_range
    FROM o JOIN r ON r.order_id = o.order_id
    WHERE o.delay IS NOT NULL
)
SELECT delay_range,
    count(DISTINCT order_id) AS total_orders,
    CAST(round(CAST(CAST(avg(score) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS avg_review_score,
    CAST(round(CAST(CAST(CAST(count(*) FILTER (WHERE score <= 2) AS DOUBLE) / count(DISTINCT order_id) * 100
         AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS pct_negative_reviews
FROM j
GROUP BY delay_range
