SELECT address, count(*) OVER same AS names, (sum(top_rows) OVER same)::BIGINT AS row_count,
       firstName, lastName, top_rows
FROM (
    SELECT address, firstName, lastName, count(*) AS top_rows
    FROM addressed_users
    WHERE address IS NOT NULL AND firstName IS NOT NULL AND lastName IS NOT NULL
    GROUP BY ALL
)
WINDOW same AS (PARTITION BY address)
QUALIFY names > 1 AND row_number() OVER (same ORDER BY top_rows DESC, firstName, lastName) = 1
