WITH publishable AS (
    SELECT row_number() OVER () AS id,
           MAP {'text': email, 'email': email, 'firstName': firstName, 'lastName': lastName} AS texts
    FROM user_records
    WHERE email <> '' AND firstName IS NOT NULL AND lastName IS NOT NULL
), parts AS (
    SELECT id, is_record, schema_id, place, texts[name] AS text,
           coalesce(printf('%02X', 2 * list_position(branches, 'null') - 2), '')
           || coalesce(array_to_string(list_transform(
               range(0, len(bin(2 * strlen(text))), 7),
               lambda bit: printf('%02X', ((2 * strlen(text)) >> bit & 127)
                                          + if((2 * strlen(text)) >> bit > 127, 128, 0))
           ), '') || hex(encode(text)), '') AS part
    FROM publishable, schema_fields
    WHERE schema_id IN (SELECT arg_max(schema_id, version) FROM schema_versions
                        WHERE subject IN ('my-topic-key', 'my-topic-value') GROUP BY subject)
), frames AS (
    SELECT id, is_record, printf('00%08X', schema_id) || string_agg(part, '' ORDER BY place) AS frame
    FROM parts
    GROUP BY id, is_record, schema_id
)
SELECT 'my-topic' AS topic, max(frame) FILTER (NOT is_record) AS key_hex,
       max(frame) FILTER (is_record) AS value_hex
FROM frames
GROUP BY id
