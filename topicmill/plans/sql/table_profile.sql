SELECT column_name, count(*) AS row_count, count(*) - count(text) AS nulls,
       count(*) FILTER (text = '') AS empties,
       count(*) FILTER (text LIKE ' %' OR text LIKE '% ') AS padded,
       count(*) FILTER (regexp_matches(text, '[^\x00-\x7F]')) AS non_ascii,
       count(DISTINCT text) AS distinct_values,
       max(strlen(text)) AS max_bytes, avg(strlen(text)) AS mean_bytes,
       (SELECT count(*) FROM user_records WHERE coalesce(email, firstName, lastName) IS NULL)
           AS all_null_rows
FROM user_records UNPIVOT INCLUDE NULLS (text FOR column_name IN (email, firstName, lastName))
GROUP BY column_name
