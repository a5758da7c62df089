-- Marks after a refresh: newest loaded order date and newest clean event time.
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
),
bk AS (
    SELECT row_number() OVER (ORDER BY book_id) AS book_sk, book_id, title, language_id, publisher_name FROM book
    WHERE language_id IN (SELECT language_id FROM book_language)
),
ctry AS (SELECT row_number() OVER (ORDER BY country_id) AS country_sk, country_id, country_name FROM country),
cust AS (
    SELECT row_number() OVER (ORDER BY ca.customer_id, ca.address_id) AS customer_sk,
           ca.customer_id, ca.address_id, ca.status_id, a.city, c.country_sk
    FROM customer_address ca
    JOIN shopper s ON s.customer_id = ca.customer_id
    JOIN address a ON a.address_id = ca.address_id
    JOIN ctry c ON c.country_id = a.country_id
),
ship AS (SELECT row_number() OVER (ORDER BY method_id) AS shipping_sk, method_id, method_name FROM shipping_method),
cur AS (SELECT customer_id, min(customer_sk) AS customer_sk FROM cust WHERE status_id = 1 GROUP BY customer_id),
lines AS (SELECT DISTINCT l.* FROM order_line l JOIN cust_order o ON o.order_id = l.order_id),
fact AS (
    SELECT row_number() OVER (ORDER BY l.line_id) AS order_line_sk, l.order_id, l.line_id, bk.book_sk,
           cur.customer_sk, ship.shipping_sk,
           CAST(year(o.order_date) * 10000 + month(o.order_date) * 100 + day(o.order_date) AS INTEGER) AS date_sk,
           l.price, l.quantity, CAST(l.price * l.quantity AS DECIMAL(16, 2)) AS total_revenue
    FROM lines l
    JOIN cust_order o ON o.order_id = l.order_id
    JOIN bk ON bk.book_id = l.book_id
    JOIN cur ON cur.customer_id = o.customer_id
    JOIN ship ON ship.method_id = o.shipping_method_id
),
marks AS (
    SELECT 'cust_order' AS table_name, CAST(max(make_date(CAST(date_sk // 10000 AS BIGINT), CAST(date_sk // 100 % 100 AS BIGINT), CAST(date_sk % 100 AS BIGINT))) AS TIMESTAMP) AS candidate FROM fact
    UNION ALL SELECT 'order_history', max(status_date) FROM clean
),
seed AS (SELECT * FROM (VALUES ('order_history'), ('cust_order'), ('customer'), ('author'), ('book')) t(table_name))
SELECT s.table_name, greatest(TIMESTAMP '2000-01-01 00:00:00', coalesce(m.candidate, TIMESTAMP '2000-01-01 00:00:00')) AS last_load_date
FROM seed s LEFT JOIN marks m ON m.table_name = s.table_name
