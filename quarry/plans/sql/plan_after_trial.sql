WITH ev AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS rn FROM ev),
s AS (SELECT plan_id, count(*)::BIGINT AS customers FROM r WHERE rn = 2 GROUP BY plan_id)
SELECT plan_id, customers, round(100.0::DOUBLE * customers / sum(customers) OVER (), 2)::DOUBLE AS pct FROM s
