WITH judged AS (
    SELECT *, max(timestamp) OVER (log ORDER BY "offset") < TIMESTAMPTZ '2024-01-22 00:00:00+00'
                  AS removed,
           max("offset") OVER log + 1 AS end_offset
    FROM topic_messages
    WINDOW log AS (PARTITION BY topic, partition)
), per_group AS (
    SELECT *, start IS NULL OR start > end_offset OR "offset" >= start AS is_unread
    FROM (SELECT DISTINCT group_id, topic FROM offset_commits)
    JOIN judged USING (topic)
    LEFT JOIN (SELECT group_id, topic, partition,
                      last(committed_offset ORDER BY committed_at, committed_offset) AS start
               FROM offset_commits GROUP BY ALL) USING (group_id, topic, partition)
)
SELECT group_id, topic, count(*) FILTER (is_unread) AS unread,
       count(*) FILTER (is_unread AND removed) AS lost,
       count(DISTINCT partition) FILTER (is_unread AND removed) AS partitions_hit
FROM per_group
GROUP BY ALL
