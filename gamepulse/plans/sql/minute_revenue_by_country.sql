SELECT minute AS timestamp, country, sum(purchaseValue) AS countryRevenue FROM kept_purchases GROUP BY ALL
