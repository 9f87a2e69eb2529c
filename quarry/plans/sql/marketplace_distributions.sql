WITH d AS (
  SELECT 'photos' AS distribution, product_photos_qty::VARCHAR AS value, count(*) AS count
  FROM products WHERE product_photos_qty IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'status', order_status, count(*) FROM shop_orders WHERE order_status IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'seller_state', seller_state, count(*) FROM sellers WHERE seller_state IS NOT NULL GROUP BY 2)
SELECT distribution, value, count::BIGINT AS count,
       round(100.0::DOUBLE * count / sum(count) OVER (PARTITION BY distribution), 2)::DOUBLE AS pct
FROM d
