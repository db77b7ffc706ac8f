SELECT partition, "offset",
       record['email'] AS email, record['firstName'] AS firstName, record['lastName'] AS lastName
FROM topic_messages AS m
JOIN value_versions AS v ON v.topic = m.topic AND is_oldest
LEFT JOIN decodings AS d ON d.bytes = m.value AND d.schema_id = v.schema_id
WHERE m.topic = 'my-topic'
QUALIFY bool_and(value IS NULL OR record IS NOT NULL)
        OVER (PARTITION BY partition ORDER BY "offset")
