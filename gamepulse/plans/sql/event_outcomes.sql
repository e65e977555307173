SELECT event_type, seq, key, outcome FROM outcomes
