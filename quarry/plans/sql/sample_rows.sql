SELECT id, smoking FROM health_screenings WHERE ('0x' || substr(md5('42:' || id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < 0.1
