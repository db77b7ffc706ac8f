SELECT email, firstName, lastName, phone, locale FROM latest_records WHERE topic = 'signups'
