-- Event count and percentage per known status, largest first.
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
