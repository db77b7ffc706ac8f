SELECT topic, partition, count(*) AS messages, count(*) FILTER (late_s > 0) AS late,
       count(*) FILTER (late_s > 60) AS over_minute, count(*) FILTER (late_s > 3600) AS over_hour,
       count(*) FILTER (late_s > 86400) AS over_day, max(late_s) AS max_late_s
FROM (
    SELECT *, max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset") AS newest,
           (epoch_us(newest) - epoch_us(timestamp)) / 1e6 AS late_s
    FROM topic_messages
)
GROUP BY ALL
