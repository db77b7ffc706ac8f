-- One row per schema and field, in order. A bare string counts as a record of one field.
SELECT schema_id, is_record, len(fields) AS field_count, place,
       fields[place] ->> 'name' AS name,
       json_extract_string(fields[place], '$.type[*]') AS branches
FROM (
    SELECT DISTINCT schema_id,
           json_exists(schema_json, '$.fields') AS is_record,
           CASE WHEN is_record THEN json_extract(schema_json, '$.fields[*]')
                ELSE ['{"name": "text", "type": "string"}'::JSON] END AS fields
    FROM schema_versions
), unnest(generate_series(1, len(fields))) AS places(place)
