SELECT topic, partition, "offset", timestamp, hex(key) AS key_hex, hex(value) AS value_hex,
       substr(hex(value), 11) AS body_hex
FROM topic_messages
WHERE topic = 'my-topic'
