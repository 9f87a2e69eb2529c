SELECT Gender, 'log_claim_amount' AS col_a, 'log_claim_amount' AS col_b, count(*)::BIGINT AS n, avg(ln(Claim_Amount))::DOUBLE AS mean_a, covar_samp(ln(Claim_Amount), ln(Claim_Amount))::DOUBLE AS covariance FROM claims GROUP BY Gender
UNION ALL
SELECT Gender, 'log_claim_amount' AS col_a, 'log_car_value' AS col_b, count(*)::BIGINT AS n, avg(ln(Claim_Amount))::DOUBLE AS mean_a, covar_samp(ln(Claim_Amount), ln(Car_Value))::DOUBLE AS covariance FROM claims GROUP BY Gender
UNION ALL
SELECT Gender, 'log_car_value' AS col_a, 'log_claim_amount' AS col_b, count(*)::BIGINT AS n, avg(ln(Car_Value))::DOUBLE AS mean_a, covar_samp(ln(Car_Value), ln(Claim_Amount))::DOUBLE AS covariance FROM claims GROUP BY Gender
UNION ALL
SELECT Gender, 'log_car_value' AS col_a, 'log_car_value' AS col_b, count(*)::BIGINT AS n, avg(ln(Car_Value))::DOUBLE AS mean_a, covar_samp(ln(Car_Value), ln(Car_Value))::DOUBLE AS covariance FROM claims GROUP BY Gender
