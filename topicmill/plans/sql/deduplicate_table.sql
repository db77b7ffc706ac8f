SELECT email, firstName, lastName, count(*) - 1 AS removed_copies
FROM user_records
WHERE coalesce(email, firstName, lastName) IS NOT NULL
GROUP BY ALL
