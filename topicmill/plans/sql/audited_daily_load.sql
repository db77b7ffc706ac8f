SELECT timestamp::DATE AS day, count(*) AS messages, count(value) - count(email) AS corrupt,
       corrupt * 20 <= messages AS passed,
       if(passed, messages, 0) AS table_rows, if(passed, 0, messages) AS held_rows,
       if(passed, count(DISTINCT email), 0) AS table_emails
FROM latest_records
WHERE topic = 'my-topic'
GROUP BY day
