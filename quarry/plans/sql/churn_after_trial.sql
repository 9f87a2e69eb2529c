WITH ev AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS rn FROM ev)
SELECT count(*) FILTER (WHERE plan_id = 4)::BIGINT AS churned,
       round(100.0::DOUBLE * count(*) FILTER (WHERE plan_id = 4) / count(*), 2)::DOUBLE AS pct
FROM r WHERE rn = 2
