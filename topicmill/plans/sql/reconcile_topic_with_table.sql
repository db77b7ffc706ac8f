SELECT email, firstName, lastName,
       count(*) FILTER (in_topic) AS topic_copies, count(*) FILTER (NOT in_topic) AS table_copies,
       CASE WHEN table_copies = 0 THEN 'only_topic' WHEN topic_copies = 0 THEN 'only_table'
            ELSE 'count_differs' END AS status
FROM (SELECT email, firstName, lastName, true AS in_topic FROM latest_records WHERE topic = 'my-topic'
      UNION ALL
      SELECT email, firstName, lastName, false FROM user_records)
GROUP BY email, firstName, lastName
HAVING topic_copies <> table_copies
