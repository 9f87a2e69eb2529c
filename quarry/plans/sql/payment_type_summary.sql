SELECT payment_type, count(DISTINCT order_id)::BIGINT AS orders, count(*)::BIGINT AS payments,
       sum(payment_value)::DOUBLE AS total_value,
       count(*) FILTER (WHERE payment_value = 0)::BIGINT AS zero_value_payments,
       avg(payment_value)::DOUBLE AS mean_value, stddev_samp(payment_value)::DOUBLE AS std_value,
       min(payment_value)::DOUBLE AS min_value, quantile_cont(payment_value, 0.25)::DOUBLE AS q1_value,
       quantile_cont(payment_value, 0.5)::DOUBLE AS median_value,
       quantile_cont(payment_value, 0.75)::DOUBLE AS q3_value, max(payment_value)::DOUBLE AS max_value
FROM (SELECT * FROM order_payments WHERE payment_type <> 'not_defined') p GROUP BY payment_type
