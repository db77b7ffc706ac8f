SELECT (row_number() OVER (ORDER BY email, firstName, lastName))::INT AS position,
       email, firstName, lastName
FROM user_records
ORDER BY 1
LIMIT 20
