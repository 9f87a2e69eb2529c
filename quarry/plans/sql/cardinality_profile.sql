SELECT 'customer_id' AS column_name, count(*)::BIGINT AS rows, count(DISTINCT customer_id)::BIGINT AS distinct_values, (count(*) - count(DISTINCT customer_id) - max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS repeats FROM shop_customers
UNION ALL
SELECT 'customer_unique_id' AS column_name, count(*)::BIGINT AS rows, count(DISTINCT customer_unique_id)::BIGINT AS distinct_values, (count(*) - count(DISTINCT customer_unique_id) - max(CASE WHEN customer_unique_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS repeats FROM shop_customers
UNION ALL
SELECT 'customer_zip_code_prefix' AS column_name, count(*)::BIGINT AS rows, count(DISTINCT customer_zip_code_prefix)::BIGINT AS distinct_values, (count(*) - count(DISTINCT customer_zip_code_prefix) - max(CASE WHEN customer_zip_code_prefix IS NULL THEN 1 ELSE 0 END))::BIGINT AS repeats FROM shop_customers
UNION ALL
SELECT 'customer_city' AS column_name, count(*)::BIGINT AS rows, count(DISTINCT customer_city)::BIGINT AS distinct_values, (count(*) - count(DISTINCT customer_city) - max(CASE WHEN customer_city IS NULL THEN 1 ELSE 0 END))::BIGINT AS repeats FROM shop_customers
UNION ALL
SELECT 'customer_state' AS column_name, count(*)::BIGINT AS rows, count(DISTINCT customer_state)::BIGINT AS distinct_values, (count(*) - count(DISTINCT customer_state) - max(CASE WHEN customer_state IS NULL THEN 1 ELSE 0 END))::BIGINT AS repeats FROM shop_customers
