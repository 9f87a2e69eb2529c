WITH c AS (SELECT payment_sequential AS position, payment_type, count(*) AS payments
           FROM (SELECT * FROM order_payments WHERE payment_type <> 'not_defined') p WHERE payment_sequential IN (1, 2) GROUP BY 1, 2)
SELECT position::INTEGER AS position, payment_type, payments::BIGINT AS payments,
       round(100.0::DOUBLE * payments / sum(payments) OVER (PARTITION BY position), 2)::DOUBLE AS pct
FROM c
