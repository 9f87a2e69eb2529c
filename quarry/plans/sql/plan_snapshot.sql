WITH ev AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions
            WHERE start_date <= DATE '2020-12-31'),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, plan_id DESC) AS rn FROM ev),
s AS (SELECT plan_id, count(*)::BIGINT AS customers FROM r WHERE rn = 1 GROUP BY plan_id)
SELECT plan_id, customers, round(100.0::DOUBLE * customers / sum(customers) OVER (), 1)::DOUBLE AS pct FROM s
