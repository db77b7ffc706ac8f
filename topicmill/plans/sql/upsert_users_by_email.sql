SELECT address, firstName, lastName, timestamp AS updated_at,
       CASE WHEN timestamp IS NULL THEN 'kept'
            WHEN bool_or(timestamp IS NULL) OVER (PARTITION BY address) THEN 'updated'
            ELSE 'inserted' END AS origin
FROM (SELECT * FROM addressed_records WHERE topic = 'my-topic'
      UNION ALL BY NAME
      SELECT * FROM addressed_users WHERE address IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY address ORDER BY timestamp DESC, partition DESC, "offset" DESC, firstName, lastName
) = 1
