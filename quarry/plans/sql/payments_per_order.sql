WITH o AS (SELECT order_id, count(DISTINCT payment_sequential) AS payment_count,
                  sum(payment_value) AS order_value FROM (SELECT * FROM order_payments WHERE payment_type <> 'not_defined') p GROUP BY order_id),
c AS (SELECT payment_count, count(*) AS order_count, sum(order_value) AS total_payment_value
      FROM o GROUP BY payment_count)
SELECT payment_count::BIGINT AS payment_count, order_count::BIGINT AS order_count,
       round(100.0::DOUBLE * order_count / sum(order_count) OVER (), 2)::DOUBLE AS pct_of_orders,
       total_payment_value::DOUBLE AS total_payment_value
FROM c
