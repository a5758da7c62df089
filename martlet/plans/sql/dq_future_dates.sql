-- Events dated after the run time 2026-01-01 00:00:00.
SELECT * FROM order_history WHERE status_date > TIMESTAMP '2026-01-01 00:00:00'
