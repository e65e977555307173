SELECT event_type, seq, key, CASE WHEN reject_reason IS NULL THEN 'main' ELSE 'side' END AS output, reject_reason FROM checked
