SELECT request_id, topic, reason, email, firstName, lastName FROM checked_requests
