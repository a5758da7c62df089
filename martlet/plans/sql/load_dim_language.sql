-- Language dimension after a first load: surrogate key = rank of language_id.
SELECT row_number() OVER (ORDER BY language_id) AS language_sk, language_id, language_code, language_name
FROM book_language
