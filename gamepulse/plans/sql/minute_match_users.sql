SELECT minute AS timestamp, CAST(count(DISTINCT player) AS INTEGER) AS distinctMatchUserIds, list_sort(list_distinct(list(player))) AS distinctMatchUserIdsArray FROM (SELECT minute, userA AS player FROM kept_matches UNION ALL SELECT minute, userB FROM kept_matches) WHERE player IS NOT NULL GROUP BY minute
