, starts AS (
    SELECT key, CAST(epoch_ms(time) AS DATE) AS cohort_day, country, platform
    FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY time, seq) AS place FROM valid) WHERE place = 1
),
sizes AS (
    SELECT cohort_day, country, platform, count(*) AS players FROM starts GROUP BY ALL
),
accepted AS (
    SELECT key, CAST(epoch_ms(time) AS DATE) AS day, false AS bought, 0 AS paid FROM valid
    UNION ALL
    SELECT key, CAST(epoch_ms(time) AS DATE), event_type = 'purchase', COALESCE(purchaseValue, 0)
    FROM checked WHERE reject_reason IS NULL
)
SELECT s.cohort_day, s.country, s.platform, CAST(a.day - s.cohort_day AS INTEGER) AS day_number, any_value(z.players),
       count(DISTINCT key), count(DISTINCT key) FILTER (bought), sum(paid)
FROM accepted a JOIN starts s USING (key) JOIN sizes z USING (cohort_day, country, platform)
GROUP BY s.cohort_day, s.country, s.platform, day_number
