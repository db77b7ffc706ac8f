SELECT topic, make_timestamp(epoch_us(timestamp))::DATE AS day, count(*) AS messages,
       count(*) FILTER (key IS NULL) AS null_keys,
       count(*) FILTER (value IS NULL) AS null_values,
       coalesce(sum(octet_length(key)), 0)::BIGINT AS key_bytes,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes
FROM topic_messages
GROUP BY ALL
