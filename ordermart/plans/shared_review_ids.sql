-- Review ids filed for more than one order.
SELECT review_id, count(DISTINCT order_id) AS order_count,
    list_sort(list(DISTINCT order_id)) AS order_ids,
    count(DISTINCT coalesce(review_score, chr(0) || 'null')) > 1 AS scores_differ
FROM order_reviews
GROUP BY review_id
HAVING count(DISTINCT order_id) >= 2
