-- All messages, with key and value read under the schemas that their headers name.
SELECT m.*, record_key, record,
       record['email'] AS email, record['firstName'] AS firstName, record['lastName'] AS lastName,
       record['phone'] AS phone, record['locale'] AS locale,
       CASE WHEN octet_length(value) > 5 AND hex(value) LIKE '00%'
            THEN ('0x' || substr(hex(value), 3, 8))::BIGINT END AS header_id,
       CASE WHEN record IS NOT NULL THEN NULL
            WHEN value IS NULL THEN 'null_value'
            WHEN octet_length(value) <= 5 THEN 'too_short'
            WHEN header_id IS NULL THEN 'bad_magic'
            WHEN header_id IN (SELECT schema_id FROM schema_fields WHERE is_record) THEN 'bad_body'
            ELSE 'unknown_schema' END AS error
FROM topic_messages AS m
LEFT JOIN (SELECT bytes AS value, record FROM decodings WHERE named_in_header AND is_record)
    USING (value)
LEFT JOIN (SELECT bytes AS key, record['text'] AS record_key
           FROM decodings WHERE named_in_header AND NOT is_record) USING (key)
