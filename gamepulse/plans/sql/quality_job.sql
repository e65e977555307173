SELECT 'init' AS event_type, seq, key, reject_reason FROM cleaned UNION ALL SELECT event_type, seq, key, reject_reason FROM checked
