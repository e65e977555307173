SELECT seq, key, time, purchaseValue, userId, productId, country, matched FROM enriched WHERE event_type = 'purchase' AND reject_reason IS NULL
