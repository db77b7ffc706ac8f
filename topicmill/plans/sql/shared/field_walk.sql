-- Every value under every record schema and every key under every string schema, read one field
-- per step. `rest` holds the unread bytes in hex. A step that fails yields no row.
SELECT bytes, schema_id, 0::BIGINT AS done, substr(hex(bytes), 11) AS rest,
       MAP {}::MAP(VARCHAR, VARCHAR) AS record
FROM (SELECT value AS bytes, true AS is_record FROM topic_messages
      UNION SELECT key, false FROM topic_messages)
JOIN schema_fields USING (is_record)
WHERE place = 1 AND bytes IS NOT NULL
UNION ALL
SELECT bytes, schema_id, done + 1, substr(after_size, size::BIGINT + 1),
       map_concat(record, MAP {name: CASE WHEN has_text THEN coalesce(
           try(decode(unhex(left(after_size, size::BIGINT)))),
           -- Not UTF-8: cut into whole characters and maximal ill-formed parts.
           array_to_string(list_transform(
               regexp_extract_all(left(after_size, size::BIGINT),
                   '(C[2-9A-F]|D.)[89AB].'
                   || '|(E0[AB].|ED[89].|E[1-9A-CEF][89AB].)([89AB].)?'
                   || '|(F0[9AB].|F[1-3][89AB].|F48.)([89AB].){0,2}|..'),
               lambda part: coalesce(try(decode(unhex(part))), chr(65533))), '')) END})
FROM (
    SELECT bytes, schema_id, done, record, name,
           if(len(branches) > 0, regexp_extract(rest, '^(0[02]|8[02](80){0,8}00)'), '') AS tag,
           if(len(branches) > 0, branches[try_cast(tag[2] AS INT) // 2 + 1] = 'string', true)
               AS has_text,
           substr(rest, len(tag) + 1) AS after_tag,
           if(has_text, regexp_extract(after_tag, '^([89A-F].){0,9}[0-7].'), '') AS varint,
           substr(after_tag, len(varint) + 1) AS after_size,
           -- Twice the length in bytes, and so the length in hex digits.
           if(has_text, list_sum(list_transform(regexp_extract_all(varint, '..'),
               lambda byte, i: (('0x' || byte)::INT & 127)::HUGEINT << (7 * (i - 1)))), 0) AS size
    FROM field_walk JOIN schema_fields USING (schema_id)
    WHERE place = done + 1
)
WHERE has_text IS NOT NULL AND size % 2 = 0 AND size <= len(after_size)
