SELECT email, firstName, lastName, phone, locale
FROM named_records
WHERE topic = 'signups' AND error IS NULL
UNION ALL
SELECT email, firstName, lastName, NULL, NULL FROM user_records
