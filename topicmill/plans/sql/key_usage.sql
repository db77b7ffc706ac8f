SELECT topic,
       CASE WHEN key IS NULL THEN 'missing'
            WHEN record_key IS NULL THEN 'unreadable'
            WHEN record_key = try_cast(record_key AS UUID)::VARCHAR THEN 'generated'
            ELSE 'given' END AS key_kind,
       count(*) AS messages, count(DISTINCT key) AS distinct_keys,
       count(*) - count(value) AS deletions
FROM named_records
GROUP BY ALL
