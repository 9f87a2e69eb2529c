WITH f AS (SELECT Vehicle_Make_Region AS r, min(claim_id) AS first FROM claims
           WHERE Vehicle_Make_Region IS NOT NULL GROUP BY 1),
c AS (SELECT r, (row_number() OVER (ORDER BY first, r) - 1)::INTEGER AS code FROM f)
SELECT claim_id, coalesce(c.code, -1)::INTEGER AS region_code
FROM claims LEFT JOIN c ON c.r = claims.Vehicle_Make_Region
