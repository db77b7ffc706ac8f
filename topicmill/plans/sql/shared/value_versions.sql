-- The versions of each topic's value schema.
SELECT left(subject, -6) AS topic, version, schema_id,
       version = min(version) OVER (PARTITION BY subject) AS is_oldest,
       version = max(version) OVER (PARTITION BY subject) AS is_latest
FROM schema_versions
WHERE subject LIKE '%-value'
