-- Orders with no event at all in the raw log.
SELECT o.order_id, o.order_date, o.customer_id FROM cust_order o
WHERE NOT EXISTS (SELECT 1 FROM order_history h WHERE h.order_id = o.order_id)
