SELECT seq, key, time, purchaseValue,
       COALESCE(time > profile_time, false) AS after_init,
       profile_country
FROM checked WHERE event_type = 'purchase'
