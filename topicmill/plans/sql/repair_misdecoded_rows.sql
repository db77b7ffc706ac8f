SELECT topic, partition, "offset", own.email, own.firstName, own.lastName,
       if(ingested.email IS NULL, 'nulled', 'wrong') AS damage
FROM named_records AS own
JOIN latest_records AS ingested USING (topic, partition, "offset")
WHERE error IS NULL AND (own.email IS DISTINCT FROM ingested.email
                         OR own.firstName IS DISTINCT FROM ingested.firstName
                         OR own.lastName IS DISTINCT FROM ingested.lastName)
