-- Damaged non-NULL name values with their first defect.
SELECT * FROM (
SELECT 'country' AS table_name, 'country_name' AS column_name, country_id AS row_id, country_name AS value,
       CASE WHEN contains(country_name, '??') THEN 'corrupt'
            WHEN regexp_full_match(country_name, '[\s\x{0B}\x{85}\p{Z}]*') THEN 'empty'
            WHEN regexp_matches(country_name, '\p{Latin}') AND regexp_matches(country_name, '[^\P{L}\p{Latin}]') THEN 'mixed_script'
       END AS reason
FROM country
UNION ALL
SELECT 'author' AS table_name, 'author_name' AS column_name, author_id AS row_id, author_name AS value,
       CASE WHEN contains(author_name, '??') THEN 'corrupt'
            WHEN regexp_full_match(author_name, '[\s\x{0B}\x{85}\p{Z}]*') THEN 'empty'
            WHEN regexp_matches(author_name, '\p{Latin}') AND regexp_matches(author_name, '[^\P{L}\p{Latin}]') THEN 'mixed_script'
       END AS reason
FROM author
UNION ALL
SELECT 'book' AS table_name, 'title' AS column_name, book_id AS row_id, title AS value,
       CASE WHEN contains(title, '??') THEN 'corrupt'
            WHEN regexp_full_match(title, '[\s\x{0B}\x{85}\p{Z}]*') THEN 'empty'
            WHEN regexp_matches(title, '\p{Latin}') AND regexp_matches(title, '[^\P{L}\p{Latin}]') THEN 'mixed_script'
       END AS reason
FROM book
UNION ALL
SELECT 'book' AS table_name, 'publisher_name' AS column_name, book_id AS row_id, publisher_name AS value,
       CASE WHEN contains(publisher_name, '??') THEN 'corrupt'
            WHEN regexp_full_match(publisher_name, '[\s\x{0B}\x{85}\p{Z}]*') THEN 'empty'
            WHEN regexp_matches(publisher_name, '\p{Latin}') AND regexp_matches(publisher_name, '[^\P{L}\p{Latin}]') THEN 'mixed_script'
       END AS reason
FROM book
UNION ALL
SELECT 'shopper' AS table_name, 'first_name' AS column_name, customer_id AS row_id, first_name AS value,
       CASE WHEN contains(first_name, '??') THEN 'corrupt'
            WHEN regexp_full_match(first_name, '[\s\x{0B}\x{85}\p{Z}]*') THEN 'empty'
            WHEN regexp_matches(first_name, '\p{Latin}') AND regexp_matches(first_name, '[^\P{L}\p{Latin}]') THEN 'mixed_script'
       END AS reason
FROM shopper
UNION ALL
SELECT 'shopper' AS table_name, 'last_name' AS column_name, customer_id AS row_id, last_name AS value,
       CASE WHEN contains(last_name, '??') THEN 'corrupt'
            WHEN regexp_full_match(last_name, '[\s\x{0B}\x{85}\p{Z}]*') THEN 'empty'
            WHEN regexp_matches(last_name, '\p{Latin}') AND regexp_matches(last_name, '[^\P{L}\p{Latin}]') THEN 'mixed_script'
       END AS reason
FROM shopper
UNION ALL
SELECT 'address' AS table_name, 'street_name' AS column_name, address_id AS row_id, street_name AS value,
       CASE WHEN contains(street_name, '??') THEN 'corrupt'
            WHEN regexp_full_match(street_name, '[\s\x{0B}\x{85}\p{Z}]*') THEN 'empty'
            WHEN regexp_matches(street_name, '\p{Latin}') AND regexp_matches(street_name, '[^\P{L}\p{Latin}]') THEN 'mixed_script'
       END AS reason
FROM address
UNION ALL
SELECT 'address' AS table_name, 'city' AS column_name, address_id AS row_id, city AS value,
       CASE WHEN contains(city, '??') THEN 'corrupt'
            WHEN regexp_full_match(city, '[\s\x{0B}\x{85}\p{Z}]*') THEN 'empty'
            WHEN regexp_matches(city, '\p{Latin}') AND regexp_matches(city, '[^\P{L}\p{Latin}]') THEN 'mixed_script'
       END AS reason
FROM address
) WHERE reason IS NOT NULL
