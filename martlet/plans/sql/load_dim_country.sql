-- Country dimension after a first load: surrogate key = rank of country_id.
SELECT row_number() OVER (ORDER BY country_id) AS country_sk, country_id, country_name FROM country
