SELECT i.seq, i.key, i.platform, p.value AS platform_name
FROM init_events i LEFT JOIN platform_snapshot p ON p.key = i.platform
