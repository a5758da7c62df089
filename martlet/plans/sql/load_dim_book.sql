-- Book dimension after a first load, with the language's surrogate key.
WITH lang AS (SELECT row_number() OVER (ORDER BY language_id) AS language_sk, language_id FROM book_language)
SELECT row_number() OVER (ORDER BY b.book_id) AS book_sk, b.book_id, b.title, b.isbn13, l.language_sk,
       b.num_pages, b.publication_date, b.publisher_name
FROM book b JOIN lang l ON b.language_id = l.language_id
