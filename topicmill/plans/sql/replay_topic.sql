SELECT 'my-topic-replay' AS topic, partition, "offset", timestamp,
       hex(key) AS key_hex, hex(value) AS value_hex
FROM topic_messages AS m
WHERE m.topic = 'my-topic'
QUALIFY max(timestamp) OVER (PARTITION BY partition ORDER BY "offset")
        >= TIMESTAMPTZ '2024-01-15 00:00:00+00'
