SELECT nullif(regexp_extract(address, '^[^@]+@([^@]+)$', 1), '') AS domain,
       count(*) AS row_count, count(DISTINCT address) AS addresses,
       count(*) / (SELECT count(*) FROM user_records) AS share
FROM addressed_users
GROUP BY 1
