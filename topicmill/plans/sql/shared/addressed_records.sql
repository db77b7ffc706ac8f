-- The readable values that have an address.
SELECT *, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
              AS address
FROM named_records
WHERE address <> ''
