SELECT partition, "offset", record_key, email, firstName, lastName, phone, locale
FROM named_records
WHERE topic = 'signups' AND error IS NULL
