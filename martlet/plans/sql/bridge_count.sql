-- Book-author pairs per author surrogate key.
WITH bk AS (
    SELECT row_number() OVER (ORDER BY book_id) AS book_sk, book_id, title, language_id, publisher_name FROM book
    WHERE language_id IN (SELECT language_id FROM book_language)
),
au AS (SELECT row_number() OVER (ORDER BY author_id) AS author_sk, author_id, coalesce(author_name, 'Unknown') AS author_name FROM author),
ab AS (SELECT DISTINCT bk.book_sk, au.author_sk FROM book_author ba JOIN bk ON bk.book_id = ba.book_id JOIN au ON au.author_id = ba.author_id)
SELECT ab.author_sk, au.author_name, count(*) AS book_count FROM ab JOIN au USING (author_sk) GROUP BY ab.author_sk, au.author_name
