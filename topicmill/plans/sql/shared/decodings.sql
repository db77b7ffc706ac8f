-- The bytes and schemas for which the walk got through all fields.
SELECT bytes, schema_id, is_record, record,
       left(hex(bytes), 10) = printf('00%08X', schema_id) AS named_in_header
FROM field_walk JOIN schema_fields USING (schema_id)
WHERE done = field_count AND place = field_count
