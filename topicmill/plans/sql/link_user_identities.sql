WITH RECURSIVE sightings AS (
    SELECT DISTINCT key, address FROM addressed_records
), links AS (
    SELECT DISTINCT a.address AS here, b.address AS there
    FROM sightings AS a JOIN sightings AS b USING (key)
), reachable AS (
    SELECT address, address AS here FROM sightings
    UNION
    SELECT address, there FROM reachable JOIN links USING (here)
)
SELECT address, min(here) AS identity, count(*) AS addresses
FROM reachable
GROUP BY address
