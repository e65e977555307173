SELECT minute AS timestamp, sum(purchaseValue) AS totalPurchaseValue, count(*) AS purchaseCount, list_sort(list_distinct(list(userId))) AS distinctPurchaseUserIdsArray, CAST(count(DISTINCT userId) AS INTEGER) AS distinctPurchaseUserIds FROM kept_purchases GROUP BY minute
