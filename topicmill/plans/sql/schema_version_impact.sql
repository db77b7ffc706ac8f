SELECT v.topic, version, count(m.record) AS readable,
       count(*) FILTER (d.record['email'] = email AND d.record['firstName'] = firstName
                        AND d.record['lastName'] = lastName) AS same,
       readable - count(d.record) AS nulled,
       readable - same - nulled AS wrong
FROM value_versions AS v
LEFT JOIN named_records AS m ON m.topic = v.topic AND error IS NULL
LEFT JOIN decodings AS d ON d.bytes = m.value AND d.schema_id = v.schema_id
GROUP BY v.topic, version
