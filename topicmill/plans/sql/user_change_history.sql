WITH flagged AS (
    SELECT *, [firstName, lastName] IS DISTINCT FROM lag([firstName, lastName])
                  OVER (PARTITION BY address ORDER BY timestamp, partition, "offset") AS changed
    FROM addressed_records
    WHERE topic = 'my-topic'
), numbered AS (
    SELECT *, count(*) FILTER (changed)
                  OVER (PARTITION BY address ORDER BY timestamp, partition, "offset") AS version
    FROM flagged
)
SELECT address, version, firstName, lastName, min(timestamp) AS valid_from,
       lead(min(timestamp)) OVER (PARTITION BY address ORDER BY version) AS valid_to,
       count(*) AS messages
FROM numbered
GROUP BY address, version, firstName, lastName
