SELECT count(DISTINCT customer_id)::BIGINT AS customers FROM subscriptions
