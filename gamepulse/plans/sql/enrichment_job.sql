SELECT event_type, seq, CASE WHEN event_type = 'purchase' THEN country END AS country, CASE WHEN event_type = 'match' THEN countryA END AS countryA, CASE WHEN event_type = 'match' THEN countryB END AS countryB, CASE WHEN event_type = 'purchase' THEN matched ELSE kept END AS kept FROM enriched WHERE reject_reason IS NULL
