SELECT order_id, max(payment_sequential)::INTEGER AS total_payments_method,
       sum(payment_value)::DOUBLE AS total_payment_value,
       sum(payment_installments)::BIGINT AS num_of_installments,
       max(CASE WHEN payment_type = 'boleto' THEN 1 ELSE 0 END)::INTEGER AS is_boleto,
       max(CASE WHEN payment_type = 'credit_card' THEN 1 ELSE 0 END)::INTEGER AS is_credit_card,
       max(CASE WHEN payment_type = 'debit_card' THEN 1 ELSE 0 END)::INTEGER AS is_debit_card,
       max(CASE WHEN payment_type = 'voucher' THEN 1 ELSE 0 END)::INTEGER AS is_voucher
FROM (SELECT * FROM order_payments WHERE payment_type <> 'not_defined') p GROUP BY order_id
