SELECT seq, country_id, country_name AS country FROM resolved
