-- Longest value and overflow count per declared text column.
SELECT 'country' AS table_name, 'country_name' AS column_name, CAST(max(length(country_name)) AS INTEGER) AS max_length, count(*) FILTER (WHERE length(country_name) > 200) AS over_limit FROM country
UNION ALL
SELECT 'book_language' AS table_name, 'language_code' AS column_name, CAST(max(length(language_code)) AS INTEGER) AS max_length, count(*) FILTER (WHERE length(language_code) > 8) AS over_limit FROM book_language
UNION ALL
SELECT 'book_language' AS table_name, 'language_name' AS column_name, CAST(max(length(language_name)) AS INTEGER) AS max_length, count(*) FILTER (WHERE length(language_name) > 50) AS over_limit FROM book_language
UNION ALL
SELECT 'shipping_method' AS table_name, 'method_name' AS column_name, CAST(max(length(method_name)) AS INTEGER) AS max_length, count(*) FILTER (WHERE length(method_name) > 100) AS over_limit FROM shipping_method
UNION ALL
SELECT 'author' AS table_name, 'author_name' AS column_name, CAST(max(length(author_name)) AS INTEGER) AS max_length, count(*) FILTER (WHERE length(author_name) > 400) AS over_limit FROM author
UNION ALL
SELECT 'book' AS table_name, 'title' AS column_name, CAST(max(length(title)) AS INTEGER) AS max_length, count(*) FILTER (WHERE length(title) > 400) AS over_limit FROM book
UNION ALL
SELECT 'book' AS table_name, 'isbn13' AS column_name, CAST(max(length(isbn13)) AS INTEGER) AS max_length, count(*) FILTER (WHERE length(isbn13) > 13) AS over_limit FROM book
UNION ALL
SELECT 'book' AS table_name, 'publisher_name' AS column_name, CAST(max(length(publisher_name)) AS INTEGER) AS max_length, count(*) FILTER (WHERE length(publisher_name) > 1000) AS over_limit FROM book
UNION ALL
SELECT 'shopper' AS table_name, 'first_name' AS column_name, CAST(max(length(first_name)) AS INTEGER) AS max_length, count(*) FILTER (WHERE length(first_name) > 200) AS over_limit FROM shopper
UNION ALL
SELECT 'shopper' AS table_name, 'last_name' AS column_name, CAST(max(length(last_name)) AS INTEGER) AS max_length, count(*) FILTER (WHERE length(last_name) > 200) AS over_limit FROM shopper
UNION ALL
SELECT 'shopper' AS table_name, 'email' AS column_name, CAST(max(length(email)) AS INTEGER) AS max_length, count(*) FILTER (WHERE length(email) > 350) AS over_limit FROM shopper
UNION ALL
SELECT 'address' AS table_name, 'street_number' AS column_name, CAST(max(length(street_number)) AS INTEGER) AS max_length, count(*) FILTER (WHERE length(street_number) > 10) AS over_limit FROM address
UNION ALL
SELECT 'address' AS table_name, 'street_name' AS column_name, CAST(max(length(street_name)) AS INTEGER) AS max_length, count(*) FILTER (WHERE length(street_name) > 200) AS over_limit FROM address
UNION ALL
SELECT 'address' AS table_name, 'city' AS column_name, CAST(max(length(city)) AS INTEGER) AS max_length, count(*) FILTER (WHERE length(city) > 100) AS over_limit FROM address
