WITH ev AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions
            WHERE start_date <= DATE '2020-12-31'),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, plan_id DESC) AS rn FROM ev)
SELECT (SELECT count(DISTINCT customer_id) FROM subscriptions
        WHERE plan_id = 3 AND year(start_date) = 2020)::BIGINT AS upgraded,
       (SELECT count(*) FROM r WHERE rn = 1 AND plan_id = 3)::BIGINT AS on_annual_at_end
