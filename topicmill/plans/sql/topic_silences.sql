SELECT topic, timestamp AS silent_from,
       coalesce(lead(timestamp) OVER (whole ORDER BY timestamp), max(timestamp) OVER ())
           AS silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_s,
       silent_s * 1e6 * count(*) OVER whole / nullif(
           max(epoch_us(timestamp)) OVER whole - min(epoch_us(timestamp)) OVER whole, 0
       ) AS expected_messages,
       lead(timestamp) OVER (whole ORDER BY timestamp) IS NULL AS ongoing
FROM topic_messages
WINDOW whole AS (PARTITION BY topic)
QUALIFY silent_s > 3600
