SELECT topic, partition, "offset", timestamp, hex(key) AS key_hex,
       CASE WHEN value IS NOT NULL
            THEN printf('00%08X', schema_id) || string_agg(part, '' ORDER BY place) END AS value_hex
FROM (
    SELECT *, record[name] AS text,
           list_position(branches, if(text IS NULL, 'null', 'string')) - 1 AS branch,
           coalesce(printf('%02X', 2 * branch), '')
           || coalesce(array_to_string(list_transform(
               range(0, len(bin(2 * strlen(text))), 7),
               lambda bit: printf('%02X', ((2 * strlen(text)) >> bit & 127)
                                          + if((2 * strlen(text)) >> bit > 127, 128, 0))
           ), '') || hex(encode(text)), '') AS part
    FROM named_records JOIN value_versions USING (topic) JOIN schema_fields USING (schema_id)
    WHERE is_latest AND (error IS NULL OR value IS NULL)
)
GROUP BY topic, partition, "offset", timestamp, key, value, schema_id
