-- The last top-level member of each name in every request that is a JSON object.
SELECT request_id, topic, member.key AS field_name, member.value ->> '$' AS text,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS json_type
FROM json_documents, json_each(document) AS member
WHERE json_type(document) = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY request_id, member.key ORDER BY member.id DESC) = 1
