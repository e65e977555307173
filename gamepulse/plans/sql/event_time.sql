SELECT seq, time, epoch_ms(time) AS timestamp, CAST(epoch_ms(time) AS DATE) AS date
FROM purchase_events
