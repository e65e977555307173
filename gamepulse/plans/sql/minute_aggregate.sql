SELECT epoch_ms(CAST(floor(time / 60000.0) AS BIGINT) * 60000) AS timestamp, productId,
       sum(purchaseValue) AS revenue, count(*) AS purchases
FROM purchase_events
GROUP BY 1, 2
