SELECT email, firstName, lastName, added_at
FROM user_records JOIN data_files ON file_path = data_file
WHERE added_at >= TIMESTAMPTZ '2023-12-08 00:00:00+00'
  AND added_at < TIMESTAMPTZ '2023-12-22 00:00:00+00'
