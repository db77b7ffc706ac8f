SELECT partition, "offset",
       CASE WHEN d.record IS NOT NULL THEN {
           'email': d.record['email'],
           'firstName': d.record['firstName'],
           'lastName': d.record['lastName']
       } END AS record
FROM topic_messages AS m
JOIN value_versions AS v USING (topic)
LEFT JOIN decodings AS d ON d.bytes = m.value AND d.schema_id = v.schema_id
WHERE topic = 'signups' AND version = 1
