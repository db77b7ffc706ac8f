SELECT topic, to_timestamp(floor(epoch(timestamp) / 3600) * 3600) AS hour_start,
       count(*) AS messages, count(*) - count(value) AS null_values,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
       coalesce(max(octet_length(value)), 0) AS max_value_bytes
FROM topic_messages
GROUP BY ALL
