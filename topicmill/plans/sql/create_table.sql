SELECT position, column_name, 'string' AS data_type, true AS nullable,
       0::BIGINT AS rows_when_created, true AS second_create_failed,
       (SELECT count(*) FROM user_records) AS rows_at_end
FROM (VALUES (1, 'email'), (2, 'firstName'), (3, 'lastName')) AS expected(position, column_name)
