-- Author dimension after a first load; a NULL name becomes 'Unknown'.
SELECT row_number() OVER (ORDER BY author_id) AS author_sk, author_id,
       coalesce(author_name, 'Unknown') AS author_name
FROM author
