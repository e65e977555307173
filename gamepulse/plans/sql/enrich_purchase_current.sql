, current_profile AS (
    SELECT key, arg_max(country, seq) AS country FROM valid GROUP BY key
)
SELECT e.seq, e.userId, c.country, c.country IS NOT NULL AS matched
FROM checked e LEFT JOIN current_profile c ON c.key = e.userId
WHERE e.event_type = 'purchase' AND e.reject_reason IS NULL
