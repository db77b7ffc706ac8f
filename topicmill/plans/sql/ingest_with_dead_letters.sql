SELECT partition, "offset", if(error IS NULL, 'table', 'dead_letter') AS destination,
       email, firstName, lastName, error, if(error IS NULL, NULL, hex(value)) AS value_hex
FROM named_records
WHERE topic = 'my-topic'
