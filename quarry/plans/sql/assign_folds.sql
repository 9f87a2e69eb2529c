SELECT id, ((row_number() OVER (PARTITION BY smoking ORDER BY ('0x' || substr(md5('42:' || id::VARCHAR), 1, 8))::BIGINT, id) - 1) % 5)::INTEGER AS fold
FROM health_screenings WHERE smoking IS NOT NULL
