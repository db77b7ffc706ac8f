-- The messages of registered topics, read under their topic's latest schema.
SELECT m.*, version,
       record['email'] AS email, record['firstName'] AS firstName, record['lastName'] AS lastName,
       record['phone'] AS phone, record['locale'] AS locale
FROM topic_messages AS m
JOIN value_versions AS v ON v.topic = m.topic AND is_latest
LEFT JOIN decodings AS d ON d.bytes = m.value AND d.schema_id = v.schema_id
