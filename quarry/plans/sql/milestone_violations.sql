WITH o AS (SELECT order_status, order_approved_at::DATE AS a, order_delivered_carrier_date::DATE AS c,
                  order_delivered_customer_date::DATE AS d, order_estimated_delivery_date::DATE AS e
           FROM shop_orders),
v AS (SELECT count(*) AS n, count(*) FILTER (WHERE a > c) AS r1, count(*) FILTER (WHERE c > d) AS r2,
             count(*) FILTER (WHERE order_status = 'delivered' AND d > e) AS r3 FROM o)
SELECT 'approved_after_carrier' AS rule, r1::BIGINT AS violations, round(100.0::DOUBLE * r1 / n, 2)::DOUBLE AS pct FROM v
UNION ALL SELECT 'carrier_after_delivery', r2::BIGINT, round(100.0::DOUBLE * r2 / n, 2)::DOUBLE FROM v
UNION ALL SELECT 'late_delivery', r3::BIGINT, round(100.0::DOUBLE * r3 / n, 2)::DOUBLE FROM v
