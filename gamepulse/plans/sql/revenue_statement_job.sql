, marked AS (
    SELECT *, CAST(epoch_ms(time) AS DATE) AS day,
           row_number() OVER (PARTITION BY key, time, purchaseValue, userId, productId ORDER BY seq) > 1 AS is_resent
    FROM kept_purchases
),
sorted_out AS (
    SELECT *, NOT is_resent AND purchaseValue > 100 AS is_outlier FROM marked
)
SELECT day, country, sum(purchaseValue) AS reported,
       COALESCE(sum(purchaseValue) FILTER (is_resent), 0) AS resent,
       COALESCE(sum(purchaseValue) FILTER (is_outlier), 0) AS outliers,
       COALESCE(sum(purchaseValue) FILTER (NOT is_resent AND NOT is_outlier), 0) AS net,
       count(*) FILTER (NOT is_resent AND NOT is_outlier) AS purchases
FROM sorted_out GROUP BY day, country
