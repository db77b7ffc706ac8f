SELECT topic, partition, lag("offset") OVER log + 1 AS gap_start, "offset" - 1 AS gap_end,
       gap_end - gap_start + 1 AS missing, lag(timestamp) OVER log AS before_at, timestamp AS after_at
FROM topic_messages
WINDOW log AS (PARTITION BY topic, partition ORDER BY "offset")
QUALIFY missing > 0
