SELECT topic, day, schema_id,
       (SELECT max(version) FROM value_versions AS v
        WHERE v.topic = u.topic AND v.schema_id = u.schema_id) AS version,
       EXISTS (FROM schema_versions AS s WHERE s.schema_id = u.schema_id) AS registered,
       messages, messages / sum(messages) OVER (PARTITION BY topic, day) AS share
FROM (
    SELECT topic, make_timestamp(epoch_us(timestamp))::DATE AS day,
           CASE WHEN octet_length(value) > 5 AND hex(value) LIKE '00%'
                THEN ('0x' || substr(hex(value), 3, 8))::BIGINT END AS schema_id,
           count(*) AS messages
    FROM topic_messages
    GROUP BY ALL
) AS u
