SELECT count(DISTINCT CASE WHEN plan_id = 4 THEN customer_id END)::BIGINT AS churned,
       round(100.0::DOUBLE * count(DISTINCT CASE WHEN plan_id = 4 THEN customer_id END)
             / count(DISTINCT customer_id), 2)::DOUBLE AS pct
FROM subscriptions
