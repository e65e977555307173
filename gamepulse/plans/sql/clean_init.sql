SELECT seq, key, eventType, time, userId, country, platform, reject_reason FROM cleaned
