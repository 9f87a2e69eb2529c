WITH o AS (SELECT order_id, max(payment_sequential)::INTEGER AS total_payments_method,
       sum(payment_value)::DOUBLE AS total_payment_value,
       sum(payment_installments)::BIGINT AS num_of_installments,
       max(CASE WHEN payment_type = 'boleto' THEN 1 ELSE 0 END)::INTEGER AS is_boleto,
       max(CASE WHEN payment_type = 'credit_card' THEN 1 ELSE 0 END)::INTEGER AS is_credit_card,
       max(CASE WHEN payment_type = 'debit_card' THEN 1 ELSE 0 END)::INTEGER AS is_debit_card,
       max(CASE WHEN payment_type = 'voucher' THEN 1 ELSE 0 END)::INTEGER AS is_voucher
FROM (SELECT * FROM order_payments WHERE payment_type <> 'not_defined') p GROUP BY order_id)
SELECT (SELECT sum(payment_value) FROM (SELECT * FROM order_payments WHERE payment_type <> 'not_defined') p)::DOUBLE AS gross_value, count(*)::BIGINT AS orders,
       avg(total_payment_value)::DOUBLE AS mean_order_value,
       stddev_samp(total_payment_value)::DOUBLE AS std_order_value,
       min(total_payment_value)::DOUBLE AS min_order_value,
       quantile_cont(total_payment_value, 0.25)::DOUBLE AS q1_order_value,
       quantile_cont(total_payment_value, 0.5)::DOUBLE AS median_order_value,
       quantile_cont(total_payment_value, 0.75)::DOUBLE AS q3_order_value,
       max(total_payment_value)::DOUBLE AS max_order_value,
       round(100.0::DOUBLE * sum(is_boleto) / count(*), 2)::DOUBLE AS pct_boleto,
       round(100.0::DOUBLE * sum(is_credit_card) / count(*), 2)::DOUBLE AS pct_credit_card,
       round(100.0::DOUBLE * sum(is_debit_card) / count(*), 2)::DOUBLE AS pct_debit_card,
       round(100.0::DOUBLE * sum(is_voucher) / count(*), 2)::DOUBLE AS pct_voucher
FROM o
