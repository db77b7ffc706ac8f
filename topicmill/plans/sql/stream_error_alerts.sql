SELECT topic, to_timestamp((floor(epoch(timestamp) / 900) - back) * 900) AS window_start,
       count(*) AS messages, count(error) AS unreadable, unreadable / messages AS error_rate,
       unreadable >= 3 AND 5 * unreadable >= messages AS alert
FROM named_records, range(4) AS quarters(back)
WHERE value IS NOT NULL
GROUP BY 1, 2
