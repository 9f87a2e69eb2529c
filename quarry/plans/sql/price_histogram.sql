WITH b AS (SELECT min(price) AS lo, max(price) AS hi FROM order_items),
c AS (SELECT CASE WHEN hi = lo THEN 1
                  ELSE least(floor((price - lo) / ((hi - lo) / 10.0))::INTEGER + 1, 10) END AS bin,
             count(*) AS rows
      FROM order_items, b GROUP BY 1),
g AS (SELECT unnest(range(1, 11)) AS bin)
SELECT g.bin::INTEGER AS bin, (lo + (g.bin - 1) * ((hi - lo) / 10.0))::DOUBLE AS bin_low,
       (lo + g.bin * ((hi - lo) / 10.0))::DOUBLE AS bin_high, coalesce(c.rows, 0)::BIGINT AS rows
FROM g CROSS JOIN b LEFT JOIN c ON c.bin = g.bin
