SELECT topic, partition, "offset", header_id AS schema_id, record_key,
       email, firstName, lastName, phone, locale, error
FROM named_records
