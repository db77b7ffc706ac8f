SELECT partition, "offset", email, firstName, lastName,
       if(max(timestamp) OVER (PARTITION BY partition ORDER BY "offset")
              >= TIMESTAMPTZ '2024-01-22 00:00:00+00', 'stream', 'backfill') AS loaded_by
FROM latest_records
WHERE topic = 'my-topic'
