SELECT review_id, count(*)::BIGINT AS rows, count(DISTINCT order_id)::BIGINT AS orders
FROM order_reviews GROUP BY review_id HAVING count(*) > 1
