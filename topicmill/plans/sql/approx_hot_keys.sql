SELECT topic, hex(key) AS key_hex,
       (sum(count(*)) OVER (PARTITION BY topic))::BIGINT AS topic_messages,
       count(*) AS estimated_messages
FROM topic_messages AS m
WHERE key IS NOT NULL
GROUP BY topic, key
QUALIFY 100 * estimated_messages >= topic_messages
