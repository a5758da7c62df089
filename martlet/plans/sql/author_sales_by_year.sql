-- Author revenue per order year through the bridge, with yearly totals.
WITH bk AS (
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
au AS (SELECT row_number() OVER (ORDER BY author_id) AS author_sk, author_id, coalesce(author_name, 'Unknown') AS author_name FROM author),
ab AS (SELECT DISTINCT bk.book_sk, au.author_sk FROM book_author ba JOIN bk ON bk.book_id = ba.book_id JOIN au ON au.author_id = ba.author_id),
fy AS (SELECT f.*, CAST(date_sk // 10000 AS INTEGER) AS year, CAST(date_sk // 100 % 100 AS INTEGER) AS month FROM fact f)
SELECT * FROM (
  WITH names AS (SELECT DISTINCT ab.book_sk, au.author_name FROM ab JOIN au USING (author_sk))
  SELECT n.author_name, fy.year, false AS is_total, CAST(sum(fy.total_revenue) AS DECIMAL(38, 2)) AS total_revenue,
         sum(fy.quantity) AS quantity, count(*) AS line_count
  FROM fy JOIN names n USING (book_sk) GROUP BY n.author_name, fy.year
  UNION ALL SELECT NULL, year, true, CAST(sum(total_revenue) AS DECIMAL(38, 2)), sum(quantity), count(*) FROM fy GROUP BY year
)
