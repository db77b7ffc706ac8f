SELECT email, firstName, lastName FROM latest_records WHERE topic = 'my-topic'
