SELECT email, firstName, lastName, count(*) AS copies_first, 2 * count(*) AS copies_second
FROM checked_requests
WHERE topic = 'my-topic' AND reason IS NULL
GROUP BY ALL
