-- Trailing 90-day mean review score per seller and review day.
WITH sr AS (
    SELECT review_id, order_id, TRY_CAST(trunc(CASE WHEN regexp_full_match(review_score, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(review_score AS DECIMAL(38,8)) END) AS INTEGER) AS score, review_comment_message AS message,
        CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') END AS created, CASE WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') END AS answered
    FROM order_reviews
), pairs AS (
    SELECT DISTINCT order_id, seller_id FROM order_lines
), x AS (
    SELECT p.seller_id, CAST(sr.created AS DATE) AS day, sr.score
    FROM sr JOIN pairs p ON p.order_id = sr.order_id
    WHERE sr.created IS NOT NULL AND sr.score IS NOT NULL
), days AS (SELECT DISTINCT seller_id, day FROM x)
SELECT d.seller_id, d.day, count(*) AS reviews_90d, avg(x.score) AS avg_score_90d
FROM days d JOIN x ON x.seller_id = d.seller_id AND x.day BETWEEN d.day - 89 AND d.day
GROUP BY d.seller_id, d.day
