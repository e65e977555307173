SELECT seq, key, time, userA, userB, winner, gameTier, duration FROM (SELECT e.seq, e.key, e.time, e.userA, e.userB, e.kept, e.reject_reason, e.event_type, m.winner, m.gameTier, m.duration FROM enriched e JOIN (SELECT DISTINCT seq, winner, gameTier, duration FROM match_events) m USING (seq)) WHERE event_type = 'match' AND reject_reason IS NULL AND NOT kept
