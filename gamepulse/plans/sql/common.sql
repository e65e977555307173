-- Shared steps of the reference SQL: lookup snapshots, cleaned inits,
-- record-key validation and payload-id enrichment, written with DuckDB's
-- ASOF joins. Query files continue this WITH list.
WITH
platform_snapshot AS (
    SELECT key, value FROM (
        SELECT key, arg_max_null(value, seq) AS value FROM platform_feed GROUP BY key
    ) WHERE value IS NOT NULL
),
country_snapshot AS (
    SELECT key, value FROM (
        SELECT key, arg_max_null(value, seq) AS value FROM country_feed GROUP BY key
    ) WHERE value IS NOT NULL
),
resolved AS (
    SELECT i.seq, i.key, i.eventType, i.time, i.userId, i.arrived_at,
           i.platform AS platform_id, i.country AS country_id,
           COALESCE(p.value, 'Unknown') AS platform_name,
           COALESCE(c.value, 'Unknown') AS country_name,
           CASE WHEN COALESCE(c.value, 'Unknown') IN ('Unknown', 'Error') THEN 'bad_country'
                WHEN COALESCE(p.value, 'Unknown') IN ('Unknown', 'Error') THEN 'bad_platform'
           END AS reject_reason
    FROM init_events i
    LEFT JOIN platform_snapshot p ON p.key = i.platform
    LEFT JOIN country_snapshot c ON c.key = i.country
),
cleaned AS (
    SELECT seq, key, eventType, time, userId, arrived_at, platform_id, country_id,
           country_name AS country,
           CASE WHEN reject_reason IS NULL AND length(platform_name) > 0
                THEN (CASE WHEN length(upper(substr(platform_name, 1, 1))) = 1
                                AND substr(platform_name, 1, 1) NOT IN
                                    -- characters whose full upper case has two or more characters
                                    ('ß', 'ŉ', 'ǰ', 'ΐ', 'ΰ', 'և', 'ﬀ', 'ﬁ', 'ﬂ', 'ﬃ', 'ﬄ', 'ﬅ', 'ﬆ')
                           THEN upper(substr(platform_name, 1, 1))
                           ELSE substr(platform_name, 1, 1) END) || substr(platform_name, 2)
                ELSE platform_name END AS platform,
           reject_reason
    FROM resolved
),
valid AS (
    SELECT * FROM cleaned WHERE reject_reason IS NULL AND key IS NOT NULL
),
events AS (
    SELECT 'purchase' AS event_type, seq, key, time, arrived_at, purchaseValue, userId, productId,
           CAST(NULL AS VARCHAR) AS userA, CAST(NULL AS VARCHAR) AS userB
    FROM purchase_events
    UNION ALL
    SELECT 'match', seq, key, time, arrived_at, NULL, NULL, NULL, userA, userB
    FROM match_events
),
checked AS (
    SELECT e.*, v.seq AS profile_seq, v.time AS profile_time,
           v.country AS profile_country, v.platform AS profile_platform,
           CASE WHEN v.seq IS NULL THEN 'no_init'
                WHEN e.time > v.time THEN NULL
                ELSE 'not_after_init' END AS reject_reason
    FROM events e ASOF LEFT JOIN valid v ON e.key = v.key AND e.seq > v.seq
),
with_buyer AS (
    SELECT c.*, b.country AS buyer_country, b.seq AS buyer_seq
    FROM checked c ASOF LEFT JOIN valid b ON c.userId = b.key AND c.seq > b.seq
),
with_a AS (
    SELECT w.*, a.country AS a_country
    FROM with_buyer w ASOF LEFT JOIN valid a ON w.userA = a.key AND w.seq > a.seq
),
with_b AS (
    SELECT w.*, b.country AS b_country
    FROM with_a w ASOF LEFT JOIN valid b ON w.userB = b.key AND w.seq > b.seq
),
enriched AS (
    SELECT event_type, seq, key, time, arrived_at, purchaseValue, userId, productId, userA, userB,
           profile_seq, profile_time, profile_country, profile_platform, reject_reason,
           buyer_country AS country, buyer_seq IS NOT NULL AS matched,
           COALESCE(a_country, '') AS countryA, COALESCE(b_country, '') AS countryB,
           COALESCE(a_country, '') <> '' OR COALESCE(b_country, '') <> '' AS kept
    FROM with_b
),
outcomes AS (
    SELECT 'init' AS event_type, seq, key, arrived_at, COALESCE(reject_reason, 'valid') AS outcome
    FROM cleaned
    UNION ALL
    SELECT event_type, seq, key, arrived_at,
           CASE WHEN reject_reason IS NOT NULL THEN reject_reason
                WHEN (event_type = 'purchase' AND matched) OR (event_type = 'match' AND kept)
                THEN 'enriched' ELSE 'unmatched' END
    FROM enriched
),
kept_purchases AS (
    SELECT *, epoch_ms(CAST(floor(time / 60000.0) AS BIGINT) * 60000) AS minute
    FROM enriched WHERE event_type = 'purchase' AND reject_reason IS NULL AND matched
),
kept_matches AS (
    SELECT *, epoch_ms(CAST(floor(time / 60000.0) AS BIGINT) * 60000) AS minute
    FROM enriched WHERE event_type = 'match' AND reject_reason IS NULL AND kept
)
