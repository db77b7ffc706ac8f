SELECT DISTINCT object_path AS path, 'orphan' AS finding,
       split_part(object_path, '/', 2) AS table_name,
       NULL::BIGINT AS catalog_bytes, size_bytes AS object_bytes
FROM bucket_objects
WHERE regexp_full_match(object_path, 'warehouse/[^/]+/data/[^/]+')
  AND object_path NOT IN (SELECT file_path FROM data_files)
  AND modified_at < TIMESTAMPTZ '2024-01-26 00:00:00+00'
UNION
SELECT file_path, if(object_path IS NULL, 'missing', 'size_mismatch'), table_name,
       file_size_bytes, size_bytes
FROM data_files LEFT JOIN bucket_objects ON object_path = file_path
WHERE replaced_at IS NULL AND size_bytes IS DISTINCT FROM file_size_bytes
