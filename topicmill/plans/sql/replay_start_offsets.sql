SELECT topic, partition, start_offset, count(*) FILTER ("offset" >= start_offset) AS messages,
       coalesce(sum(octet_length(value)) FILTER ("offset" >= start_offset), 0)::BIGINT AS value_bytes,
       count(*) FILTER ("offset" >= start_offset AND NOT due) AS older_messages
FROM (
    SELECT *, timestamp >= TIMESTAMPTZ '2024-01-15 00:00:00+00' AS due,
           coalesce(min("offset") FILTER (due) OVER log, max("offset") OVER log + 1) AS start_offset
    FROM topic_messages
    WINDOW log AS (PARTITION BY topic, partition)
)
GROUP BY ALL
