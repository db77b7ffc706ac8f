SELECT topic, email, firstName, lastName, requested, coalesce(arrived, 0) AS delivered,
       requested - delivered AS missing
FROM (SELECT topic, email, firstName, lastName, count(*) AS requested
      FROM checked_requests WHERE reason IS NULL GROUP BY ALL)
LEFT JOIN (SELECT topic, email, firstName, lastName, count(*) AS arrived
           FROM named_records GROUP BY ALL) USING (topic, email, firstName, lastName)
WHERE missing > 0
