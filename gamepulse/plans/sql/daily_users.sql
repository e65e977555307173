SELECT epoch_ms(CAST(floor(time / 86400000.0) AS BIGINT) * 86400000) AS timestamp, country, platform, count(DISTINCT userId) AS numberOfUsers FROM cleaned WHERE reject_reason IS NULL GROUP BY ALL
