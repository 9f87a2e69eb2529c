WITH f AS (SELECT customer_id, min(start_date) FILTER (WHERE plan_id = 0) AS t,
                  min(start_date) FILTER (WHERE plan_id = 3) AS a
           FROM subscriptions GROUP BY customer_id),
g AS (SELECT (floor(date_diff('day', t, a) / 30) * 30)::INTEGER AS band_start
      FROM f WHERE t IS NOT NULL AND a IS NOT NULL)
SELECT band_start, (band_start + 29)::INTEGER AS band_end,
       band_start::VARCHAR || '-' || (band_start + 29)::VARCHAR || ' days' AS label,
       count(*)::BIGINT AS customers
FROM g GROUP BY band_start
