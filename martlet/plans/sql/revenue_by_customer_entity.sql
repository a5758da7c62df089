-- Revenue, orders and lines per real customer after linking shopper records.
WITH RECURSIVE k AS (
    SELECT customer_id, lower(regexp_replace(email, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS email_key
    FROM shopper
),
memberships AS (
    SELECT customer_id, 'e:' || email_key AS grp FROM k WHERE email_key IS NOT NULL AND email_key <> ''
    UNION
    SELECT ca.customer_id, 'a:' || CAST(ca.address_id AS VARCHAR) FROM customer_address ca
    WHERE ca.customer_id IN (SELECT customer_id FROM shopper)
),
edges AS (
    SELECT a.customer_id AS src, b.customer_id AS dst FROM memberships a JOIN memberships b ON a.grp = b.grp
),
reach(src, dst) AS (
    SELECT customer_id, customer_id FROM shopper
    UNION
    SELECT r.src, e.dst FROM reach r JOIN edges e ON e.src = r.dst
),
comp AS (SELECT src AS customer_id, min(dst) AS entity_id FROM reach GROUP BY src),
ent AS (SELECT customer_id, entity_id, count(*) OVER (PARTITION BY entity_id) AS entity_size FROM comp),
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
)
SELECT e.entity_id, e.entity_size, count(DISTINCT c.customer_id) AS buying_records, count(DISTINCT f.order_id) AS orders,
       count(*) AS line_count, CAST(sum(f.total_revenue) AS DECIMAL(38, 2)) AS total_revenue
FROM fact f JOIN cust c USING (customer_sk) JOIN ent e ON e.customer_id = c.customer_id
GROUP BY e.entity_id, e.entity_size
