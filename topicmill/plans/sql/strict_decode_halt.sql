SELECT topic, partition, halt_offset,
       count(*) FILTER (halt_offset IS NULL OR "offset" < halt_offset) AS passed,
       count(*) FILTER ("offset" >= halt_offset) AS blocked,
       count(*) FILTER (is_corrupt) AS corrupt
FROM (
    SELECT m.*, value IS NOT NULL AND record IS NULL AS is_corrupt,
           min("offset") FILTER (is_corrupt) OVER (PARTITION BY m.topic, partition) AS halt_offset
    FROM topic_messages AS m
    JOIN value_versions AS v ON v.topic = m.topic AND is_oldest
    LEFT JOIN decodings AS d ON d.bytes = m.value AND d.schema_id = v.schema_id
)
GROUP BY ALL
