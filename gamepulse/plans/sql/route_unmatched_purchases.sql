SELECT seq, key, time, purchaseValue, userId, productId FROM enriched WHERE event_type = 'purchase' AND reject_reason IS NULL AND NOT matched
