-- The backup holds every raw event-log row exactly as read.
SELECT * FROM order_history
