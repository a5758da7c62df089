-- Clean log pivoted to one date column per status label.
WITH clean AS (
    SELECT history_id, order_id, status_id, status_date FROM (
        SELECT h.*, o.order_date AS o_date, o.order_id AS o_id,
               row_number() OVER (PARTITION BY h.history_id ORDER BY h.status_id, h.status_date) AS copy_rank,
               min(h.history_id) OVER (PARTITION BY h.order_id, h.status_id, h.status_date) AS first_id
        FROM order_history h LEFT JOIN cust_order o ON h.order_id = o.order_id
    ) j
    WHERE copy_rank = 1 AND order_id IS NOT NULL AND status_id IS NOT NULL AND status_date IS NOT NULL
      AND o_id IS NOT NULL AND status_id IN (1, 2, 3, 4, 5, 6)
      AND status_date >= CAST(o_date AS TIMESTAMP) AND status_date <= TIMESTAMP '2026-01-01 00:00:00'
      AND history_id = first_id
)
SELECT order_id,
  max(CASE WHEN status_id = 1 THEN CAST(status_date AS DATE) END) AS order_received,
  max(CASE WHEN status_id = 2 THEN CAST(status_date AS DATE) END) AS pending_delivery,
  max(CASE WHEN status_id = 3 THEN CAST(status_date AS DATE) END) AS delivery_in_progress,
  max(CASE WHEN status_id = 4 THEN CAST(status_date AS DATE) END) AS delivered,
  max(CASE WHEN status_id = 5 THEN CAST(status_date AS DATE) END) AS cancelled,
  max(CASE WHEN status_id = 6 THEN CAST(status_date AS DATE) END) AS returned
FROM clean GROUP BY order_id
