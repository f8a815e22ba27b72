-- One typed row per review with sentiment, comment flag and whole hours to answer.
WITH r AS (
    SELECT review_id, order_id,
        CASE WHEN regexp_full_match(review_score, '-?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(trunc(TRY_CAST(review_score AS DECIMAL(38,8))) AS INTEGER) END AS score,
        review_comment_title, review_comment_message,
        CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') END AS created,
        CASE WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') END AS answered
    FROM order_reviews
)
SELECT review_id, order_id, score AS review_score, review_comment_title, review_comment_message,
    created AS review_creation_date, answered AS review_answer_timestamp,
    CASE WHEN score IN (1, 2) THEN 'negative' WHEN score = 3 THEN 'neutral'
         WHEN score IN (4, 5) THEN 'positive' END AS sentiment_bucket,
    review_comment_message IS NOT NULL AS has_comment,
    CAST(date_sub('hour', created, answered) AS BIGINT) AS response_time_hours
FROM r
