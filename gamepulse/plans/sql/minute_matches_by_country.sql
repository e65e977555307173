SELECT minute AS timestamp, countryA AS country, count(*) AS matchesByCountry FROM kept_matches GROUP BY ALL
