-- Distinct orders in the log, those with an Order Received event, and the gap.
SELECT count(DISTINCT order_id) AS total_unique_orders,
       count(DISTINCT order_id) FILTER (WHERE status_id = 1) AS orders_with_step1,
       count(DISTINCT order_id) - count(DISTINCT order_id) FILTER (WHERE status_id = 1) AS orders_missing_step1
FROM order_history
