WITH c AS (SELECT customer_id, date_trunc('month', min(start_date))::DATE AS cohort_month FROM subscriptions GROUP BY 1),
m AS (SELECT unnest(generate_series((SELECT min(cohort_month) FROM c)::TIMESTAMP, (SELECT max(start_date) FROM subscriptions)::TIMESTAMP,
                                    INTERVAL 1 MONTH))::DATE AS month),
p AS (
  SELECT c.customer_id, cohort_month, month, max({'d': start_date, 'p': plan_id}).p AS plan
  FROM c JOIN m ON month >= cohort_month JOIN subscriptions s ON s.customer_id = c.customer_id AND start_date <= last_day(month)
  GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, count(*)::BIGINT AS customers,
       (count(*) FILTER (plan <> 4))::BIGINT AS active, 100.0::DOUBLE * count(*) FILTER (plan <> 4) / count(*) AS retention_pct
FROM p GROUP BY cohort_month, month
