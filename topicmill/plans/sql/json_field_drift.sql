SELECT topic, field_name, json_type, count(*) AS requests, min(request_id) AS first_request_id,
       bool_or(declared IS NOT NULL) AS in_schema
FROM json_members
LEFT JOIN (SELECT topic, name AS field_name, true AS declared
           FROM value_versions JOIN schema_fields USING (schema_id) WHERE is_latest)
    USING (topic, field_name)
GROUP BY ALL
