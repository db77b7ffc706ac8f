SELECT v.topic, v.version, column_names, count("offset") AS row_count,
       count("offset") - count(email) AS null_rows, count(DISTINCT email) AS distinct_emails
FROM value_versions AS v
JOIN (SELECT schema_id, string_agg(name, ',' ORDER BY place) AS column_names
      FROM schema_fields GROUP BY schema_id) USING (schema_id)
LEFT JOIN latest_records AS r ON r.topic = v.topic
WHERE is_latest
GROUP BY ALL
