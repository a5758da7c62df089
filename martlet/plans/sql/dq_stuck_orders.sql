-- Order Received events older than 30 days of orders that never moved past it.
SELECT h.order_id, h.status_date AS received_date,
       CAST(date_diff('day', CAST(h.status_date AS DATE), DATE '2026-01-01') AS INTEGER) AS days_stuck
FROM order_history h
WHERE h.status_id = 1 AND h.order_id IS NOT NULL AND h.status_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM order_history x WHERE x.order_id = h.order_id AND x.status_id > 1)
  AND date_diff('day', CAST(h.status_date AS DATE), DATE '2026-01-01') > 30
ORDER BY days_stuck DESC
