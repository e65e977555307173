SELECT event_type, seq, key, CASE WHEN event_type = 'purchase' THEN userId ELSE userA END AS payload_id, outcome FROM (SELECT e.*, o.outcome FROM enriched e JOIN (SELECT DISTINCT event_type, seq, outcome FROM outcomes) o USING (event_type, seq)) WHERE key IS NOT NULL AND outcome IN ('enriched', 'unmatched') AND (CASE WHEN event_type = 'purchase' THEN userId ELSE userA END) IS DISTINCT FROM key
