SELECT order_id, payment_sequential,
       (CASE WHEN payment_type = 'credit_card' THEN 1 ELSE 0 END)::INTEGER AS is_credit_card,
       (CASE WHEN payment_type = 'boleto' THEN 1 ELSE 0 END)::INTEGER AS is_boleto,
       (CASE WHEN payment_type = 'voucher' THEN 1 ELSE 0 END)::INTEGER AS is_voucher,
       (CASE WHEN payment_type = 'debit_card' THEN 1 ELSE 0 END)::INTEGER AS is_debit_card,
       (CASE WHEN payment_type = 'not_defined' THEN 1 ELSE 0 END)::INTEGER AS is_not_defined
FROM order_payments
