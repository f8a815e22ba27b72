-- Twenty most used comment words per sentiment bucket.
WITH sr AS (
    SELECT review_id, order_id, TRY_CAST(trunc(CASE WHEN regexp_full_match(review_score, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(review_score AS DECIMAL(38,8)) END) AS INTEGER) AS score, review_comment_message AS message,
        CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') END AS created, CASE WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') END AS answered
    FROM order_reviews
), b AS (
    SELECT review_id, order_id, message,
        CASE WHEN score IN (1, 2) THEN 'negative' WHEN score = 3 THEN 'neutral'
             WHEN score IN (4, 5) THEN 'positive' END AS bucket
    FROM sr
), w AS (
    SELECT DISTINCT review_id, order_id, bucket, word FROM (
        SELECT review_id, order_id, bucket, unnest(regexp_split_to_array(lower(message), '[^\p{L}]+')) AS word
        FROM b WHERE bucket IS NOT NULL AND message IS NOT NULL
    ) WHERE length(word) >= 3
), c AS (SELECT bucket, word, count(*) AS reviews FROM w GROUP BY bucket, word)
SELECT * FROM (
    SELECT bucket AS sentiment_bucket, word, reviews,
        CAST(row_number() OVER (PARTITION BY bucket ORDER BY reviews DESC, word) AS INTEGER) AS word_rank
    FROM c
) WHERE word_rank <= 20
