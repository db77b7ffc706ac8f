-- The stored users with their address, or null.
SELECT *, nullif(
    translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''
) AS address
FROM user_records
