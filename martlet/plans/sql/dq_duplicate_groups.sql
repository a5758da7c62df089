-- (order, status, time) combinations occurring more than once; NULLs group together.
SELECT order_id, status_id, status_date, count(*) AS occurrences
FROM order_history GROUP BY order_id, status_id, status_date HAVING count(*) > 1
