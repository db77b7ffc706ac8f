SELECT topic, partition, "offset", version, email, firstName, lastName, phone, locale
FROM latest_records
