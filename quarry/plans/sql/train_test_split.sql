SELECT id, CASE WHEN ('0x' || substr(md5('42:' || id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < 0.33 THEN 'test' ELSE 'train' END AS side
FROM health_screenings WHERE smoking IS NOT NULL
