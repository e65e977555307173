SELECT key, seq, time, country, platform, lead(seq) OVER (PARTITION BY key ORDER BY seq) AS replaced_by_seq FROM (SELECT DISTINCT key, seq, time, country, platform FROM valid)
