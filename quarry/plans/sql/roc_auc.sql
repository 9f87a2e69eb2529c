WITH s AS (SELECT Car_Value AS threshold, count(*) FILTER (WHERE Claim_Amount_Indicator = 1) AS pos,
                  count(*) FILTER (WHERE Claim_Amount_Indicator <> 1) AS neg
           FROM claims WHERE Car_Value IS NOT NULL GROUP BY 1),
t AS (SELECT sum(pos) AS p, sum(neg) AS n FROM s),
c AS (SELECT threshold, sum(pos) OVER (ORDER BY threshold DESC) AS cp, sum(neg) OVER (ORDER BY threshold DESC) AS cn FROM s),
pts AS (SELECT threshold::DOUBLE AS threshold, (cn::DOUBLE / n)::DOUBLE AS fpr, (cp::DOUBLE / p)::DOUBLE AS tpr FROM c, t
        UNION ALL SELECT NULL, 0.0, 0.0),
o AS (SELECT fpr, tpr, lag(fpr) OVER (ORDER BY coalesce(threshold, 'infinity'::DOUBLE) DESC) AS pf,
             lag(tpr) OVER (ORDER BY coalesce(threshold, 'infinity'::DOUBLE) DESC) AS pt FROM pts)
SELECT coalesce(sum((fpr - pf) * (tpr + pt) / 2), 0)::DOUBLE AS auc,
       (SELECT count(*) FROM claims WHERE Claim_Amount_Indicator = 1)::BIGINT AS positives,
       (SELECT count(*) FROM claims WHERE Claim_Amount_Indicator <> 1)::BIGINT AS negatives
FROM o
