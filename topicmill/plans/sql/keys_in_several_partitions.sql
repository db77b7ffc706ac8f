SELECT topic, hex(key) AS key_hex, count(DISTINCT partition) AS partitions, count(*) AS messages,
       count(*) - list_max(map_values(histogram(partition)))::BIGINT AS stray_messages
FROM topic_messages
WHERE key IS NOT NULL
GROUP BY topic, key
HAVING partitions > 1
