SELECT 'platform' AS feed, key, value FROM platform_snapshot
UNION ALL
SELECT 'country', key, value FROM country_snapshot
