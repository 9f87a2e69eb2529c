WITH ev AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions)
SELECT plan_id,
       CASE plan_id WHEN 0 THEN 'trial' WHEN 1 THEN 'basic monthly' WHEN 2 THEN 'pro monthly'
                    WHEN 3 THEN 'pro annual' WHEN 4 THEN 'churn' END AS plan_name,
       count(*)::BIGINT AS starts
FROM ev WHERE start_date > DATE '2020-12-31' GROUP BY plan_id
