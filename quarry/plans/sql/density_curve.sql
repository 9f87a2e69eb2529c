WITH r AS (SELECT smoking, hemoglobin AS v FROM health_screenings WHERE smoking IS NOT NULL AND hemoglobin IS NOT NULL),
b AS (SELECT min(v) AS lo, max(v) AS hi FROM r),
g AS (SELECT smoking, count(*) AS n, stddev_samp(v) * power(count(*)::DOUBLE, -0.2) AS h FROM r GROUP BY 1),
pts AS (SELECT unnest(range(0, 100)) AS point),
x AS (SELECT point, lo + point * ((hi - lo) / 99.0) AS x FROM pts, b)
SELECT g.smoking, x.point::INTEGER AS point, x.x::DOUBLE AS x,
       (sum(exp(-power((x.x - r.v) / g.h, 2) / 2) / (g.h * sqrt(2 * pi()))) / g.n)::DOUBLE AS density
FROM g JOIN r ON r.smoking = g.smoking CROSS JOIN x
GROUP BY g.smoking, x.point, x.x, g.n
