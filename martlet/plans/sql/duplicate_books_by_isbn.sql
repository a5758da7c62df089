-- Books sharing a normalised ISBN (no hyphens or blanks, thirteen digits) with another book.
WITH k AS (
    SELECT book_id, regexp_replace(isbn13, '[\s\x{0B}\x{85}\p{Z}\-]', '', 'g') AS isbn_key, title FROM book
)
SELECT book_id, isbn_key, group_size, title FROM (
    SELECT book_id, isbn_key, count(*) OVER (PARTITION BY isbn_key) AS group_size, title
    FROM k WHERE regexp_full_match(isbn_key, '[0-9]{13}')
) WHERE group_size > 1
