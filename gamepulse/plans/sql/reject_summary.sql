SELECT day, event_type, outcome, events, events / total AS share FROM (SELECT day, event_type, outcome, events, sum(events) OVER (PARTITION BY day, event_type) AS total FROM (SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS day, event_type, outcome, count(*) AS events FROM outcomes GROUP BY ALL)) WHERE outcome NOT IN ('valid', 'enriched')
