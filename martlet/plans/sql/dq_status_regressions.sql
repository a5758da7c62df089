-- Events whose status is below the status recorded just before it for the order.
WITH seq AS (
    SELECT order_id, status_id, status_date,
           lag(status_id) OVER w AS prev_status_id,
           lag(status_date) OVER w AS prev_status_date,
           row_number() OVER w AS pos
    FROM order_history WHERE order_id IS NOT NULL
    WINDOW w AS (PARTITION BY order_id ORDER BY status_date ASC NULLS FIRST, history_id)
)
SELECT order_id, status_id, status_date, prev_status_id, prev_status_date FROM seq
WHERE pos > 1 AND status_id < prev_status_id AND status_id NOT IN (5, 6)
