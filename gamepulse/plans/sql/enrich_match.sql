SELECT seq, key, userA, userB, countryA, countryB, kept FROM enriched WHERE event_type = 'match' AND reject_reason IS NULL
