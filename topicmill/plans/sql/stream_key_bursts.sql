WITH flagged AS (
    SELECT *, epoch_us(timestamp)
              - epoch_us(lag(timestamp) OVER (PARTITION BY topic, key ORDER BY timestamp)) AS pause
    FROM topic_messages
    WHERE key IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 300e6) OVER (PARTITION BY topic, key ORDER BY timestamp)
                  AS burst
    FROM flagged
)
SELECT topic, hex(key) AS key_hex, min(timestamp) AS first_at, max(timestamp) AS last_at,
       count(*) AS messages, coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes
FROM numbered
GROUP BY topic, key, burst
HAVING count(*) >= 3
