, match_countries AS (
    SELECT DISTINCT seq, countryA, countryB FROM kept_matches
)
SELECT 'init_enriched' AS topic, key, eventType, time, userId, country, platform, NULL AS purchaseValue, NULL AS productId,
       NULL AS userA, NULL AS userB, NULL AS userAPostmatchInfo, NULL AS userBPostmatchInfo, NULL AS winner,
       NULL AS gameTier, NULL AS duration, NULL AS countryA, NULL AS countryB
FROM cleaned WHERE reject_reason IS NULL
UNION ALL
SELECT 'in_app_purchase_enriched', key, 'in_app_purchase', time, userId, country, NULL, purchaseValue, productId,
       NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM kept_purchases
UNION ALL
SELECT 'match_enriched', key, eventType, time, NULL, NULL, NULL, NULL, NULL, userA, userB, userAPostmatchInfo,
       userBPostmatchInfo, winner, gameTier, duration, countryA, countryB
FROM match_events JOIN match_countries USING (seq)
