SELECT seq, key, trim(country) AS country, trim(platform) AS platform,
       epoch_ms(time) AS timestamp, CAST(epoch_ms(time) AS DATE) AS date
FROM init_events
