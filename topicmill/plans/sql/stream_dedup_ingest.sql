SELECT DISTINCT ON (key, value, timestamp)
       hex(key) AS key_hex, timestamp, email, firstName, lastName
FROM latest_records
WHERE topic = 'my-topic'
