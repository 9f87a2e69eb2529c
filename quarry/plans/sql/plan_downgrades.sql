WITH ev AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions),
l AS (SELECT *, lag(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS prev_plan FROM ev)
SELECT count(DISTINCT customer_id)::BIGINT AS customers
FROM l WHERE plan_id = 1 AND year(start_date) = 2020 AND prev_plan = 2
