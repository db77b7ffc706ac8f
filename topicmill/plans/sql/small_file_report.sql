SELECT table_name, count(*) AS live_files, sum(file_size_bytes)::BIGINT AS total_bytes,
       sum(record_count)::BIGINT AS records, count(*) FILTER (record_count = 0) AS empty_files,
       count(*) FILTER (file_size_bytes < 402653184) AS small_files,
       sum(if(file_size_bytes < 402653184, file_size_bytes, 0))::BIGINT AS small_bytes,
       list_sort(list(file_size_bytes))[(count(*) + 1) // 2] AS median_bytes,
       small_files >= 2 AS needs_compaction
FROM data_files
WHERE replaced_at IS NULL
GROUP BY table_name
