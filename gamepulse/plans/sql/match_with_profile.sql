SELECT seq, key, profile_seq, profile_time, profile_country, profile_platform FROM checked WHERE event_type = 'match'
