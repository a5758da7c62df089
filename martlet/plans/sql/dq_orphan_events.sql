-- Event-log rows whose order does not exist.
SELECT h.* FROM order_history h
WHERE NOT EXISTS (SELECT 1 FROM cust_order o WHERE o.order_id = h.order_id)
