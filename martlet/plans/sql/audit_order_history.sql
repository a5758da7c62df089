-- Rows found by each of the twelve diagnostics of the raw event log.
SELECT '2A' AS check_id, 'dq_null_profile' AS check_name, (SELECT count(*) FROM order_history WHERE order_id IS NULL OR status_id IS NULL OR status_date IS NULL) AS offending
UNION ALL
SELECT '2B', 'dq_orphan_events', (SELECT count(*) FROM (
SELECT h.* FROM order_history h
WHERE NOT EXISTS (SELECT 1 FROM cust_order o WHERE o.order_id = h.order_id)
))
UNION ALL
SELECT '2C', 'dq_invalid_status', (SELECT count(*) FROM (
SELECT * FROM order_history WHERE status_id IS NULL OR status_id NOT IN (1, 2, 3, 4, 5, 6)
))
UNION ALL
SELECT '2D', 'dq_temporal_violations', (SELECT count(*) FROM (
SELECT h.history_id, h.order_id, o.order_date, h.status_date,
       CAST(date_diff('day', o.order_date, CAST(h.status_date AS DATE)) AS INTEGER) AS day_diff
FROM order_history h JOIN cust_order o ON h.order_id = o.order_id
WHERE h.status_date < CAST(o.order_date AS TIMESTAMP)
))
UNION ALL
SELECT '2E', 'dq_future_dates', (SELECT count(*) FROM (
SELECT * FROM order_history WHERE status_date > TIMESTAMP '2026-01-01 00:00:00'
))
UNION ALL
SELECT '2F', 'dq_duplicate_groups', (SELECT count(*) FROM (
SELECT order_id, status_id, status_date, count(*) AS occurrences
FROM order_history GROUP BY order_id, status_id, status_date HAVING count(*) > 1
))
UNION ALL
SELECT '2G', 'dq_orders_without_history', (SELECT count(*) FROM (
SELECT o.order_id, o.order_date, o.customer_id FROM cust_order o
WHERE NOT EXISTS (SELECT 1 FROM order_history h WHERE h.order_id = o.order_id)
))
UNION ALL
SELECT '2H', 'dq_status_regressions', (SELECT count(*) FROM (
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
))
UNION ALL
SELECT '2I', 'dq_skipped_statuses', (SELECT count(*) FROM (
SELECT order_id FROM order_history WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING bool_or(status_id = 4) AND NOT coalesce(bool_or(status_id IN (2, 3)), false)
))
UNION ALL
SELECT '2J', 'dq_stuck_orders', (SELECT count(*) FROM (
SELECT h.order_id, h.status_date AS received_date,
       CAST(date_diff('day', CAST(h.status_date AS DATE), DATE '2026-01-01') AS INTEGER) AS days_stuck
FROM order_history h
WHERE h.status_id = 1 AND h.order_id IS NOT NULL AND h.status_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM order_history x WHERE x.order_id = h.order_id AND x.status_id > 1)
  AND date_diff('day', CAST(h.status_date AS DATE), DATE '2026-01-01') > 30
ORDER BY days_stuck DESC
))
UNION ALL
SELECT '2K', 'dq_status_distribution', (SELECT count(*) FROM (
WITH c AS (
    SELECT status_id, count(*) AS total_records FROM order_history
    WHERE status_id IN (1, 2, 3, 4, 5, 6) GROUP BY status_id
)
SELECT CASE status_id WHEN 1 THEN 'Order Received' WHEN 2 THEN 'Pending Delivery'
           WHEN 3 THEN 'Delivery In Progress' WHEN 4 THEN 'Delivered'
           WHEN 5 THEN 'Cancelled' WHEN 6 THEN 'Returned' END AS status_value,
       total_records,
       CAST(round(CAST(total_records AS DECIMAL(38, 10)) * 100 / sum(total_records) OVER (), 2) AS DECIMAL(5, 2)) AS percentage
FROM c ORDER BY total_records DESC
))
UNION ALL
SELECT '2L', 'dq_funnel_integrity', (SELECT orders_missing_step1 FROM (
SELECT count(DISTINCT order_id) AS total_unique_orders,
       count(DISTINCT order_id) FILTER (WHERE status_id = 1) AS orders_with_step1,
       count(DISTINCT order_id) - count(DISTINCT order_id) FILTER (WHERE status_id = 1) AS orders_missing_step1
FROM order_history
))
