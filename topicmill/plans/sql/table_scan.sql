SELECT email, firstName, lastName FROM user_records
