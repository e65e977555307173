SELECT key, arg_max(seq, seq) AS seq, arg_max(time, seq) AS time, arg_max(userId, seq) AS userId, arg_max(country, seq) AS country, arg_max(platform, seq) AS platform FROM valid GROUP BY key
