SELECT minute AS timestamp, sum(purchaseValue) AS totalPurchaseValue, count(*) AS purchaseCount, count(DISTINCT userId) AS buyers FROM kept_purchases GROUP BY minute
