WITH valid_commits AS (
    SELECT *
    FROM offset_commits
    JOIN (SELECT topic, partition, max("offset") + 1 AS end_offset FROM topic_messages GROUP BY ALL)
        USING (topic, partition)
    WHERE committed_offset <= end_offset
), waits AS (
    SELECT r.group_id, m.topic, timestamp,
           (epoch_us(min(committed_at)) - epoch_us(timestamp)) / 1e6 AS wait_s
    FROM (SELECT DISTINCT group_id, topic FROM offset_commits) AS r
    JOIN topic_messages AS m USING (topic)
    LEFT JOIN valid_commits AS c ON c.group_id = r.group_id AND c.topic = m.topic
        AND c.partition = m.partition AND committed_offset > m."offset"
    GROUP BY r.group_id, m.topic, m.partition, m."offset", timestamp
)
SELECT group_id, topic, make_timestamp(epoch_us(timestamp))::DATE AS day,
       count(wait_s) AS handled, count(*) - count(wait_s) AS pending,
       avg(if(wait_s < 0, 0, wait_s)) AS mean_delay_s, max(if(wait_s < 0, 0, wait_s)) AS max_delay_s
FROM waits
GROUP BY ALL
