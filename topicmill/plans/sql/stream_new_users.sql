SELECT address, timestamp AS first_seen_at, firstName, lastName,
       count(*) OVER (PARTITION BY address) AS messages
FROM addressed_records
ANTI JOIN addressed_users USING (address)
WHERE topic = 'my-topic'
QUALIFY row_number() OVER (PARTITION BY address ORDER BY timestamp, partition, "offset") = 1
