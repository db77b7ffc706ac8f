WITH positions AS (
    SELECT group_id, topic, partition,
           last(committed_offset ORDER BY committed_at, committed_offset) AS position
    FROM offset_commits
    GROUP BY ALL
), assigned AS (
    SELECT group_id, topic, partition, min("offset") AS first_offset, max("offset") + 1 AS end_offset
    FROM (SELECT DISTINCT group_id, topic FROM offset_commits) JOIN topic_messages USING (topic)
    GROUP BY ALL
), compared AS (
    SELECT *, position IS NULL OR position > end_offset OR "offset" >= position AS is_unread
    FROM assigned
    FULL JOIN positions USING (group_id, topic, partition)
    LEFT JOIN topic_messages USING (topic, partition)
)
SELECT group_id, topic, partition, position, end_offset,
       count("offset") FILTER (is_unread) AS unread,
       min(timestamp) FILTER (is_unread) AS oldest_unread_at,
       coalesce(position < first_offset, false) AS expired
FROM compared
GROUP BY ALL
