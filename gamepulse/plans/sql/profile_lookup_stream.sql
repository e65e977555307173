, asked AS (
    SELECT 'purchase' AS event_type, seq, 'key' AS role, key AS player_id FROM purchase_events
    UNION ALL SELECT 'purchase', seq, 'buyer', userId FROM purchase_events
    UNION ALL SELECT 'match', seq, 'key', key FROM match_events
    UNION ALL SELECT 'match', seq, 'userA', userA FROM match_events
    UNION ALL SELECT 'match', seq, 'userB', userB FROM match_events
)
SELECT a.event_type, a.seq, a.role, a.player_id, v.seq, v.time, v.country, v.platform
FROM asked a ASOF LEFT JOIN valid v ON a.player_id = v.key AND a.seq > v.seq
