-- The three book languages earning the most revenue in each country.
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
lg AS (SELECT row_number() OVER (ORDER BY language_id) AS language_sk, language_id, language_name FROM book_language),
bkl AS (SELECT bk.book_sk, bk.book_id, lg.language_sk FROM bk JOIN lg ON lg.language_id = bk.language_id)
SELECT country_sk, country_name, rank, language_id, language_name, total_revenue FROM (
  SELECT c.country_sk, ctry.country_name, lg.language_id, lg.language_name, CAST(sum(f.total_revenue) AS DECIMAL(38, 2)) AS total_revenue,
         CAST(row_number() OVER (PARTITION BY c.country_sk ORDER BY sum(f.total_revenue) DESC, lg.language_id) AS INTEGER) AS rank
  FROM fact f JOIN cust c USING (customer_sk) JOIN ctry ON ctry.country_sk = c.country_sk
  JOIN bkl USING (book_sk) JOIN lg ON lg.language_sk = bkl.language_sk
  GROUP BY c.country_sk, ctry.country_name, lg.language_id, lg.language_name
) WHERE rank <= 3
