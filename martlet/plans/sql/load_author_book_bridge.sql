-- Distinct (book_sk, author_sk) pairs whose book and author both resolve.
WITH lang AS (SELECT language_id FROM book_language),
bk AS (SELECT row_number() OVER (ORDER BY book_id) AS book_sk, book_id FROM book
       WHERE language_id IN (SELECT language_id FROM lang)),
au AS (SELECT row_number() OVER (ORDER BY author_id) AS author_sk, author_id FROM author)
SELECT DISTINCT bk.book_sk, au.author_sk
FROM book_author ba JOIN bk ON bk.book_id = ba.book_id JOIN au ON au.author_id = ba.author_id
