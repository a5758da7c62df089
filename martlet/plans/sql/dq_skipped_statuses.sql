-- Delivered orders that have neither a Pending Delivery nor an In Progress event.
SELECT order_id FROM order_history WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING bool_or(status_id = 4) AND NOT coalesce(bool_or(status_id IN (2, 3)), false)
