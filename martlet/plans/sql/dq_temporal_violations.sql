-- Events dated before their order, with the signed calendar-day difference.
SELECT h.history_id, h.order_id, o.order_date, h.status_date,
       CAST(date_diff('day', o.order_date, CAST(h.status_date AS DATE)) AS INTEGER) AS day_diff
FROM order_history h JOIN cust_order o ON h.order_id = o.order_id
WHERE h.status_date < CAST(o.order_date AS TIMESTAMP)
