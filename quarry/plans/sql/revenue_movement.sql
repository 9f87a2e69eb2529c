WITH months AS (SELECT unnest(generate_series(date_trunc('month', min(start_date)), date_trunc('month', max(start_date)),
                                              INTERVAL 1 MONTH))::DATE AS month FROM subscriptions),
held AS (SELECT m.month, c.customer_id,
                (SELECT s.plan_id FROM subscriptions s
                 WHERE s.customer_id = c.customer_id AND s.start_date <= last_day(m.month)
                 ORDER BY s.start_date DESC, s.plan_id DESC LIMIT 1) AS plan_id
         FROM months m, (SELECT DISTINCT customer_id FROM subscriptions) c),
worth AS (SELECT month, customer_id,
                 CASE plan_id WHEN 1 THEN 9.90 WHEN 2 THEN 19.90 WHEN 3 THEN 199.00::DOUBLE / 12 ELSE 0 END::DOUBLE AS v
          FROM held),
pairs AS (SELECT month, v, coalesce(lag(v) OVER (PARTITION BY customer_id ORDER BY month), 0) AS p FROM worth)
SELECT month, sum(p) AS opening,
       sum(CASE WHEN p = 0 THEN v ELSE 0 END) AS gained,
       sum(CASE WHEN p > 0 AND v > p THEN v - p ELSE 0 END) AS expansion,
       sum(CASE WHEN v > 0 AND v < p THEN p - v ELSE 0 END) AS contraction,
       sum(CASE WHEN v = 0 THEN p ELSE 0 END) AS lost, sum(v) AS closing
FROM pairs GROUP BY month
