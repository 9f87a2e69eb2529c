SELECT 'Gender' AS col_a, 'Gender' AS col_b, CASE WHEN stddev_samp(Gender) = 0 OR stddev_samp(Gender) = 0 THEN NULL ELSE covar_samp(Gender, Gender) / (stddev_samp(Gender) * stddev_samp(Gender)) END::DOUBLE AS corr FROM claims
UNION ALL
SELECT 'Gender' AS col_a, 'Age' AS col_b, CASE WHEN stddev_samp(Gender) = 0 OR stddev_samp(Age) = 0 THEN NULL ELSE covar_samp(Gender, Age) / (stddev_samp(Gender) * stddev_samp(Age)) END::DOUBLE AS corr FROM claims
UNION ALL
SELECT 'Gender' AS col_a, 'Engine_Capacity' AS col_b, CASE WHEN stddev_samp(Gender) = 0 OR stddev_samp(Engine_Capacity) = 0 THEN NULL ELSE covar_samp(Gender, Engine_Capacity) / (stddev_samp(Gender) * stddev_samp(Engine_Capacity)) END::DOUBLE AS corr FROM claims
UNION ALL
SELECT 'Gender' AS col_a, 'Vehicle_Age' AS col_b, CASE WHEN stddev_samp(Gender) = 0 OR stddev_samp(Vehicle_Age) = 0 THEN NULL ELSE covar_samp(Gender, Vehicle_Age) / (stddev_samp(Gender) * stddev_samp(Vehicle_Age)) END::DOUBLE AS corr FROM claims
UNION ALL
SELECT 'Gender' AS col_a, 'Car_Value' AS col_b, CASE WHEN stddev_samp(Gender) = 0 OR stddev_samp(Car_Value) = 0 THEN NULL ELSE covar_samp(Gender, Car_Value) / (stddev_samp(Gender) * stddev_samp(Car_Value)) END::DOUBLE AS corr FROM claims
UNION ALL
SELECT 'Gender' AS col_a, 'Claim_Amount' AS col_b, CASE WHEN stddev_samp(Gender) = 0 OR stddev_samp(Claim_Amount) = 0 THEN NULL ELSE covar_samp(Gender, Claim_Amount) / (stddev_samp(Gender) * stddev_samp(Claim_Amount)) END::DOUBLE AS corr FROM claims
UNION ALL
SELECT 'Age' AS col_a, 'Gender' AS col_b, CASE WHEN stddev_samp(Age) = 0 OR stddev_samp(Gender) = 0 THEN NULL ELSE covar_samp(Age, Gender) / (stddev_samp(Age) * stddev_samp(Gender)) END::DOUBLE AS corr FROM claims
UNION ALL
SELECT 'Age' AS col_a, 'Age' AS col_b, CASE WHEN stddev_samp(Age) = 0 OR stddev_samp(Age) = 0 THEN NULL ELSE covar_samp(Age, Age) / (stddev_samp(Age) * stddev_samp(Age)) END::DOUBLE AS corr FROM claims
UNION ALL
SELECT 'Age' AS col_a, 'Engine_Capacity' AS col_b, CASE WHEN stddev_samp(Age) = 0 OR stddev_samp(Engine_Capacity) = 0 THEN NULL ELSE covar_samp(Age, Engine_Capacity) / (stddev_samp(Age) * stddev_samp(Engine_Capacity)) END::DOUBLE AS corr FROM claims
UNION ALL
SELECT 'Age' AS col_a, 'Vehicle_Age' AS col_b, CASE WHEN stddev_samp(Age) = 0 OR stddev_samp(Vehicle_Age) = 0 THEN NULL ELSE covar_samp(Age, Vehicle_Age) / (stddev_samp(Age) * stddev_samp(Vehicle_Age)) END::DOUBLE AS corr FROM claims
UNION ALL
SELECT 'Age' AS col_a, 'Car_Value' AS col_b, CASE WHEN stddev_samp(Age) = 0 OR stddev_samp(Car_Value) = 0 THEN NULL ELSE covar_samp(Age, Car_Value) / (stddev_samp(Age) * stddev_samp(Car_Value)) END::DOUBLE AS corr FROM claims
UNION ALL
SELECT 'Age' AS col_a, 'Claim_Amount' AS col_b, CASE WHEN stddev_samp(Age) = 0 OR stddev_samp(Claim_Amount) = 0 THEN NULL ELSE covar_samp(Age, Claim_Amount) / (stddev_samp(Age) * stddev_samp(Claim_Amount)) END::DOUBLE AS corr FROM claims
UNION ALL
SELECT 'Engine_Capacity' AS col_a, 'Gender' AS col_b, CASE WHEN stddev_samp(Engine_Capacity) = 0 OR stddev_samp(Gender) = 0 THEN NULL ELSE covar_samp(Engine_Capacity, Gender) / (stddev_samp(Engine_Capacity) * stddev_samp(Gender)) END::DOUBLE AS corr FROM claims
UNION ALL
SELECT 'Engine_Capacity' AS col_a, 'Age' AS col_b, CASE WHEN stddev_samp(Engine_Capacity) = 0 OR stddev_samp(Age) = 0 THEN NULL ELSE covar_samp(Engine_Capacity, Age) / (stddev_samp(Engine_Capacity) * stddev_samp(Age)) END::DOUBLE AS corr FROM claims
UNION ALL
SELECT 'Engine_Capacity' AS col_a, 'Engine_Capacity' AS col_b, CASE WHEN stddev_samp(Engine_Capacity) = 0 OR stddev_samp(Engine_Capacity) = 0 THEN NULL ELSE covar_samp(Engine_Capacity, Engine_Capacity) / (stddev_samp(Engine_Capacity) * stddev_samp(Engine_Capacity)) END::DOUBLE AS corr FROM claims
UNION ALL
SELECT 'Engine_Capacity' AS col_a, 'Vehicle_Age' AS col_b, CASE WHEN stddev_samp(Engine_Capacity) = 0 OR stddev_samp(Vehicle_Age) = 0 THEN NULL ELSE covar_samp(Engine_Capacity, Vehicle_Age) / (stddev_samp(Engine_Capacity) * stddev_samp(Vehicle_Age)) END::DOUBLE AS corr FROM claims
UNION ALL
SELECT 'Engine_Capacity' AS col_a, 'Car_Value' AS col_b, CASE WHEN stddev_samp(Engine_Capacity) = 0 OR stddev_samp(Car_Value) = 0 THEN NULL ELSE covar_samp(Engine_Capacity, Car_Value) / (stddev_samp(Engine_Capacity) * stddev_samp(Car_Value)) END::DOUBLE AS corr FROM claims
UNION ALL
SELECT 'Engine_Capacity' AS col_a, 'Claim_Amount' AS col_b, CASE WHEN stddev_samp(Engine_Capacity) = 0 OR stddev_samp(Claim_Amount) = 0 THEN NULL ELSE covar_samp(Engine_Capacity, Claim_Amount) / (stddev_samp(Engine_Capacity) * stddev_samp(Claim_Amount)) END::DOUBLE AS corr FROM claims
UNION ALL
SELECT 'Vehicle_Age' AS col_a, 'Gender' AS col_b, CASE WHEN stddev_samp(Vehicle_Age) = 0 OR stddev_samp(Gender) = 0 THEN NULL ELSE covar_samp(Vehicle_Age, Gender) / (stddev_samp(Vehicle_Age) * stddev_samp(Gender)) END::DOUBLE AS corr FROM claims
UNION ALL
SELECT 'Vehicle_Age' AS col_a, 'Age' AS col_b, CASE WHEN stddev_samp(Vehicle_Age) = 0 OR stddev_samp(Age) = 0 THEN NULL ELSE covar_samp(Vehicle_Age, Age) / (stddev_samp(Vehicle_Age) * stddev_samp(Age)) END::DOUBLE AS corr FROM claims
UNION ALL
SELECT 'Vehicle_Age' AS col_a, 'Engine_Capacity' AS col_b, CASE WHEN stddev_samp(Vehicle_Age) = 0 OR stddev_samp(Engine_Capacity) = 0 THEN NULL ELSE covar_samp(Vehicle_Age, Engine_Capacity) / (stddev_samp(Vehicle_Age) * stddev_samp(Engine_Capacity)) END::DOUBLE AS corr FROM claims
UNION ALL
SELECT 'Vehicle_Age' AS col_a, 'Vehicle_Age' AS col_b, CASE WHEN stddev_samp(Vehicle_Age) = 0 OR stddev_samp(Vehicle_Age) = 0 THEN NULL ELSE covar_samp(Vehicle_Age, Vehicle_Age) / (stddev_samp(Vehicle_Age) * stddev_samp(Vehicle_Age)) END::DOUBLE AS corr FROM claims
UNION ALL
SELECT 'Vehicle_Age' AS col_a, 'Car_Value' AS col_b, CASE WHEN stddev_samp(Vehicle_Age) = 0 OR stddev_samp(Car_Value) = 0 THEN NULL ELSE covar_samp(Vehicle_Age, Car_Value) / (stddev_samp(Vehicle_Age) * stddev_samp(Car_Value)) END::DOUBLE AS corr FROM claims
UNION ALL
SELECT 'Vehicle_Age' AS col_a, 'Claim_Amount' AS col_b, CASE WHEN stddev_samp(Vehicle_Age) = 0 OR stddev_samp(Claim_Amount) = 0 THEN NULL ELSE covar_samp(Vehicle_Age, Claim_Amount) / (stddev_samp(Vehicle_Age) * stddev_samp(Claim_Amount)) END::DOUBLE AS corr FROM claims
UNION ALL
SELECT 'Car_Value' AS col_a, 'Gender' AS col_b, CASE WHEN stddev_samp(Car_Value) = 0 OR stddev_samp(Gender) = 0 THEN NULL ELSE covar_samp(Car_Value, Gender) / (stddev_samp(Car_Value) * stddev_samp(Gender)) END::DOUBLE AS corr FROM claims
UNION ALL
SELECT 'Car_Value' AS col_a, 'Age' AS col_b, CASE WHEN stddev_samp(Car_Value) = 0 OR stddev_samp(Age) = 0 THEN NULL ELSE covar_samp(Car_Value, Age) / (stddev_samp(Car_Value) * stddev_samp(Age)) END::DOUBLE AS corr FROM claims
UNION ALL
SELECT 'Car_Value' AS col_a, 'Engine_Capacity' AS col_b, CASE WHEN stddev_samp(Car_Value) = 0 OR stddev_samp(Engine_Capacity) = 0 THEN NULL ELSE covar_samp(Car_Value, Engine_Capacity) / (stddev_samp(Car_Value) * stddev_samp(Engine_Capacity)) END::DOUBLE AS corr FROM claims
UNION ALL
SELECT 'Car_Value' AS col_a, 'Vehicle_Age' AS col_b, CASE WHEN stddev_samp(Car_Value) = 0 OR stddev_samp(Vehicle_Age) = 0 THEN NULL ELSE covar_samp(Car_Value, Vehicle_Age) / (stddev_samp(Car_Value) * stddev_samp(Vehicle_Age)) END::DOUBLE AS corr FROM claims
UNION ALL
SELECT 'Car_Value' AS col_a, 'Car_Value' AS col_b, CASE WHEN stddev_samp(Car_Value) = 0 OR stddev_samp(Car_Value) = 0 THEN NULL ELSE covar_samp(Car_Value, Car_Value) / (stddev_samp(Car_Value) * stddev_samp(Car_Value)) END::DOUBLE AS corr FROM claims
UNION ALL
SELECT 'Car_Value' AS col_a, 'Claim_Amount' AS col_b, CASE WHEN stddev_samp(Car_Value) = 0 OR stddev_samp(Claim_Amount) = 0 THEN NULL ELSE covar_samp(Car_Value, Claim_Amount) / (stddev_samp(Car_Value) * stddev_samp(Claim_Amount)) END::DOUBLE AS corr FROM claims
UNION ALL
SELECT 'Claim_Amount' AS col_a, 'Gender' AS col_b, CASE WHEN stddev_samp(Claim_Amount) = 0 OR stddev_samp(Gender) = 0 THEN NULL ELSE covar_samp(Claim_Amount, Gender) / (stddev_samp(Claim_Amount) * stddev_samp(Gender)) END::DOUBLE AS corr FROM claims
UNION ALL
SELECT 'Claim_Amount' AS col_a, 'Age' AS col_b, CASE WHEN stddev_samp(Claim_Amount) = 0 OR stddev_samp(Age) = 0 THEN NULL ELSE covar_samp(Claim_Amount, Age) / (stddev_samp(Claim_Amount) * stddev_samp(Age)) END::DOUBLE AS corr FROM claims
UNION ALL
SELECT 'Claim_Amount' AS col_a, 'Engine_Capacity' AS col_b, CASE WHEN stddev_samp(Claim_Amount) = 0 OR stddev_samp(Engine_Capacity) = 0 THEN NULL ELSE covar_samp(Claim_Amount, Engine_Capacity) / (stddev_samp(Claim_Amount) * stddev_samp(Engine_Capacity)) END::DOUBLE AS corr FROM claims
UNION ALL
SELECT 'Claim_Amount' AS col_a, 'Vehicle_Age' AS col_b, CASE WHEN stddev_samp(Claim_Amount) = 0 OR stddev_samp(Vehicle_Age) = 0 THEN NULL ELSE covar_samp(Claim_Amount, Vehicle_Age) / (stddev_samp(Claim_Amount) * stddev_samp(Vehicle_Age)) END::DOUBLE AS corr FROM claims
UNION ALL
SELECT 'Claim_Amount' AS col_a, 'Car_Value' AS col_b, CASE WHEN stddev_samp(Claim_Amount) = 0 OR stddev_samp(Car_Value) = 0 THEN NULL ELSE covar_samp(Claim_Amount, Car_Value) / (stddev_samp(Claim_Amount) * stddev_samp(Car_Value)) END::DOUBLE AS corr FROM claims
UNION ALL
SELECT 'Claim_Amount' AS col_a, 'Claim_Amount' AS col_b, CASE WHEN stddev_samp(Claim_Amount) = 0 OR stddev_samp(Claim_Amount) = 0 THEN NULL ELSE covar_samp(Claim_Amount, Claim_Amount) / (stddev_samp(Claim_Amount) * stddev_samp(Claim_Amount)) END::DOUBLE AS corr FROM claims
