SELECT s.partition, s."offset",
       m.partition AS matched_partition, m."offset" AS matched_offset, m.timestamp AS matched_at
FROM topic_messages AS s
LEFT JOIN (SELECT * FROM topic_messages WHERE topic = 'my-topic' AND value IS NOT NULL) AS m
    ON m.key = s.key AND epoch_us(m.timestamp) - epoch_us(s.timestamp) BETWEEN 0 AND 3600e6
WHERE s.topic = 'signups' AND s.key IS NOT NULL AND s.value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY s.partition, s."offset" ORDER BY m.timestamp, m.partition, m."offset"
) = 1
