SELECT seq, key, productId, purchaseValue,
       COALESCE(length(productId) BETWEEN 1 AND 100 AND purchaseValue >= 0, false) AS passed
FROM purchase_events
