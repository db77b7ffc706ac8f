SELECT partition, hex(key) AS key_hex, "offset", email, firstName, lastName
FROM named_records
WHERE topic = 'my-topic' AND key IS NOT NULL
QUALIFY "offset" = max("offset") OVER (PARTITION BY partition, key) AND value IS NOT NULL
