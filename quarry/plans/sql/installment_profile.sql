SELECT payment_type, payment_installments, count(*)::BIGINT AS payments,
       avg(payment_value)::DOUBLE AS mean_value, stddev_samp(payment_value)::DOUBLE AS std_value,
       min(payment_value)::DOUBLE AS min_value, quantile_cont(payment_value, 0.5)::DOUBLE AS median_value,
       max(payment_value)::DOUBLE AS max_value
FROM (SELECT * FROM order_payments WHERE payment_type <> 'not_defined') p GROUP BY payment_type, payment_installments
UNION ALL
SELECT NULL, payment_installments, count(*)::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE,
       NULL::DOUBLE, NULL::DOUBLE
FROM (SELECT * FROM order_payments WHERE payment_type <> 'not_defined') p WHERE payment_installments <> 0 GROUP BY payment_installments
