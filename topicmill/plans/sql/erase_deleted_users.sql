SELECT email, firstName, lastName
FROM addressed_users
ANTI JOIN (
    SELECT address
    FROM addressed_records
    WHERE topic = 'my-topic' AND key IN (
        SELECT key FROM topic_messages WHERE topic = 'my-topic'
        GROUP BY key HAVING last(value IS NULL ORDER BY timestamp, partition, "offset"))
) USING (address)
