WITH q AS (SELECT Claim_Amount_Indicator, count(Claim_Amount) AS n, quantile_cont(Claim_Amount, 0.25) AS q1,
                  quantile_cont(Claim_Amount, 0.5) AS median, quantile_cont(Claim_Amount, 0.75) AS q3
           FROM claims GROUP BY 1),
j AS (SELECT c.Claim_Amount_Indicator, c.Claim_Amount AS v, q.q1 - 1.5 * (q.q3 - q.q1) AS lo,
             q.q3 + 1.5 * (q.q3 - q.q1) AS hi FROM claims c JOIN q USING (Claim_Amount_Indicator)),
w AS (SELECT Claim_Amount_Indicator, min(v) FILTER (WHERE v BETWEEN lo AND hi) AS whisker_low,
             max(v) FILTER (WHERE v BETWEEN lo AND hi) AS whisker_high,
             count(*) FILTER (WHERE NOT (v BETWEEN lo AND hi)) AS outliers FROM j GROUP BY 1)
SELECT Claim_Amount_Indicator, n::BIGINT AS n, q1::DOUBLE AS q1, median::DOUBLE AS median, q3::DOUBLE AS q3,
       (q3 - q1)::DOUBLE AS iqr, whisker_low::DOUBLE AS whisker_low, whisker_high::DOUBLE AS whisker_high,
       outliers::BIGINT AS outliers
FROM q JOIN w USING (Claim_Amount_Indicator)
