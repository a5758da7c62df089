-- Event-log rows with a NULL or unknown status.
SELECT * FROM order_history WHERE status_id IS NULL OR status_id NOT IN (1, 2, 3, 4, 5, 6)
