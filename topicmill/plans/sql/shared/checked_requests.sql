-- Every request with its reason for rejection, or its three fields.
SELECT request_id, topic, record_key,
       CASE WHEN record_value IS NULL THEN 'missing_value'
            WHEN document IS NULL THEN 'invalid_json'
            WHEN json_type(document) <> 'OBJECT' THEN 'wrong_type'
            WHEN coalesce(present, 0) < 3 THEN 'missing_field'
            WHEN strings < 3 THEN 'wrong_type' END AS reason,
       if(reason IS NULL, texts['email'], NULL) AS email,
       if(reason IS NULL, texts['firstName'], NULL) AS firstName,
       if(reason IS NULL, texts['lastName'], NULL) AS lastName
FROM json_documents
LEFT JOIN (
    SELECT request_id, count_if(json_type <> 'null') AS present,
           count_if(json_type = 'string') AS strings, map(list(field_name), list(text)) AS texts
    FROM json_members
    WHERE field_name IN ('email', 'firstName', 'lastName')
    GROUP BY request_id
) USING (request_id)
