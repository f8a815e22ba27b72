-- Review answer times per month of review creation.
WITH sr AS (
    SELECT review_id, order_id, TRY_CAST(trunc(CASE WHEN regexp_full_match(review_score, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(review_score AS DECIMAL(38,8)) END) AS INTEGER) AS score, review_comment_message AS message,
        CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') END AS created, CASE WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') END AS answered
    FROM order_reviews
), h AS (
    SELECT strftime(created, '%Y-%m') AS month, message IS NOT NULL AS has_comment,
        date_sub('hour', created, answered) AS hours
    FROM sr WHERE created IS NOT NULL
), med AS (
    SELECT month, hours AS median_hours FROM (
        SELECT month, hours, row_number() OVER (PARTITION BY month ORDER BY hours) AS rn,
            count(*) OVER (PARTITION BY month) AS n
        FROM h WHERE hours IS NOT NULL
    ) WHERE rn = (n + 1) // 2
)
SELECT h.month, count(*) AS reviews, count(hours) AS answered,
    count(*) FILTER (WHERE hours >= 0 AND hours < 24) AS within_24h,
    count(*) FILTER (WHERE hours < 0) AS negative_hours,
    any_value(med.median_hours) AS median_hours,
    count(*) FILTER (WHERE has_comment) AS commented
FROM h LEFT JOIN med ON med.month = h.month
GROUP BY h.month
