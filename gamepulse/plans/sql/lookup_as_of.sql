, feeds_then AS (
    SELECT 'platform' AS feed, key, value, seq FROM platform_feed
    WHERE arrived_at <= TIMESTAMPTZ '2026-03-15 00:00:00+00'
    UNION ALL
    SELECT 'country', key, value, seq FROM country_feed
    WHERE arrived_at <= TIMESTAMPTZ '2026-03-15 00:00:00+00'
)
SELECT feed, key, value FROM (
    SELECT feed, key, arg_max_null(value, seq) AS value FROM feeds_then GROUP BY feed, key
) WHERE value IS NOT NULL
