-- NULL count per critical column of the raw event log, and the row count.
SELECT count(*) FILTER (WHERE order_id IS NULL) AS null_order_id,
       count(*) FILTER (WHERE status_id IS NULL) AS null_status_id,
       count(*) FILTER (WHERE status_date IS NULL) AS null_status_date,
       count(*) AS total_rows
FROM order_history
