WITH p AS (SELECT customer_unique_id, count(*) AS n FROM shop_customers GROUP BY 1)
SELECT count(*)::BIGINT AS customers, count(*) FILTER (WHERE n > 1)::BIGINT AS repeat_customers,
       round(100.0::DOUBLE * count(*) FILTER (WHERE n > 1) / count(*), 2)::DOUBLE AS pct_repeat,
       (SELECT count(DISTINCT customer_city) FROM shop_customers)::BIGINT AS cities,
       (SELECT count(DISTINCT customer_state) FROM shop_customers)::BIGINT AS states
FROM p
