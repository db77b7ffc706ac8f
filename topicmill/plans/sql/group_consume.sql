SELECT topic, partition, "offset", record_key, email, firstName, lastName, error
FROM named_records
LEFT JOIN (
    SELECT topic, partition, last(committed_offset ORDER BY committed_at, committed_offset) AS start
    FROM offset_commits
    WHERE group_id = 'default-consumer-group'
    GROUP BY ALL
) USING (topic, partition)
WHERE topic = 'my-topic'
QUALIFY start IS NULL OR "offset" >= start OR start > max("offset") OVER (PARTITION BY partition) + 1
