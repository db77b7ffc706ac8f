SELECT m.partition, m."offset", m.email, m.firstName, m.lastName,
       s.timestamp AS signup_at, s.phone, s.locale
FROM named_records AS m
LEFT JOIN addressed_records AS own USING (topic, partition, "offset")
LEFT JOIN addressed_records AS s
    ON s.topic = 'signups' AND s.address = own.address AND s.timestamp <= m.timestamp
WHERE m.topic = 'my-topic' AND m.record IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY m.partition, m."offset" ORDER BY s.timestamp DESC, s.partition DESC, s."offset" DESC
) = 1
