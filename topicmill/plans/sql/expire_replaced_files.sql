SELECT table_name, file_path, replaced_at, size_bytes,
       (sum(size_bytes) OVER (PARTITION BY table_name))::BIGINT AS table_bytes
FROM data_files
JOIN (SELECT DISTINCT * FROM bucket_objects) ON object_path = file_path
WHERE replaced_at < TIMESTAMPTZ '2024-01-24 00:00:00+00'
