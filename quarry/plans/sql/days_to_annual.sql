WITH f AS (SELECT customer_id, min(start_date) FILTER (WHERE plan_id = 0) AS t,
                  min(start_date) FILTER (WHERE plan_id = 3) AS a
           FROM subscriptions GROUP BY customer_id)
SELECT count(*)::BIGINT AS customers, avg(date_diff('day', t, a))::DOUBLE AS mean_days
FROM f WHERE t IS NOT NULL AND a IS NOT NULL
