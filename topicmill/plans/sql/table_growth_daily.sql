WITH files AS (
    SELECT *, make_timestamp(epoch_us(added_at))::DATE AS added,
           make_timestamp(epoch_us(replaced_at))::DATE AS replaced
    FROM data_files
), file_days AS (
    SELECT *, added <= day AND (replaced IS NULL OR replaced > day) AS live
    FROM (SELECT table_name, added AS day FROM files UNION SELECT table_name, replaced FROM files)
    JOIN files USING (table_name)
    WHERE day IS NOT NULL
)
SELECT table_name, day, count(*) FILTER (added = day) AS added_files,
       count(*) FILTER (replaced = day) AS replaced_files, count(*) FILTER (live) AS live_files,
       sum(if(live, file_size_bytes, 0))::BIGINT AS live_bytes,
       sum(if(live, record_count, 0))::BIGINT AS live_records
FROM file_days
GROUP BY ALL
