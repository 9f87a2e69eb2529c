WITH ev AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions)
SELECT date_trunc('month', start_date)::DATE AS month, count(*)::BIGINT AS trials
FROM ev WHERE plan_id = 0 GROUP BY 1
