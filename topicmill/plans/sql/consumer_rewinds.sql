SELECT *, (SELECT count(*) FROM topic_messages AS m
           WHERE m.topic = c.topic AND m.partition = c.partition
             AND m."offset" >= to_offset AND m."offset" < from_offset) AS redelivered
FROM (
    SELECT group_id, topic, partition, committed_at AS rewound_at,
           lag(committed_offset) OVER (
               PARTITION BY group_id, topic, partition ORDER BY committed_at, committed_offset
           ) AS from_offset,
           committed_offset AS to_offset
    FROM offset_commits
    QUALIFY to_offset < from_offset
) AS c
