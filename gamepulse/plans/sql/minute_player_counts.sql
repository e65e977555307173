SELECT minute AS timestamp, count(DISTINCT player) AS players FROM (SELECT minute, userA AS player FROM kept_matches UNION ALL SELECT minute, userB FROM kept_matches) GROUP BY minute
