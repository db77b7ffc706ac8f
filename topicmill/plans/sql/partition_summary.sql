SELECT topic, partition, count(*) AS messages,
       min("offset") AS first_offset, max("offset") AS last_offset,
       min(timestamp) AS earliest_at, max(timestamp) AS latest_at,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
       count(DISTINCT key) AS distinct_keys, max(key_messages) AS top_key_messages,
       count(*) / avg(count(*)) OVER (PARTITION BY topic) AS skew
FROM (SELECT *, count(key) OVER (PARTITION BY topic, partition, key) AS key_messages
      FROM topic_messages)
GROUP BY topic, partition
