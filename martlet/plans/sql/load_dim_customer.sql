-- Versioned customer dimension after a first load at 2026-01-01 00:00:00.
WITH c AS (SELECT row_number() OVER (ORDER BY country_id) AS country_sk, country_id FROM country),
r AS (
    SELECT ca.customer_id, s.first_name, s.last_name, s.email, ca.address_id,
           a.street_number, a.street_name, a.city, c.country_sk, ca.status_id
    FROM customer_address ca
    JOIN shopper s ON s.customer_id = ca.customer_id
    JOIN address a ON a.address_id = ca.address_id
    JOIN c ON c.country_id = a.country_id
)
SELECT row_number() OVER (ORDER BY customer_id, address_id) AS customer_sk,
       customer_id, first_name, last_name, email, address_id, street_number, street_name, city,
       country_sk, status_id, DATE '2026-01-01' AS start_date,
       CASE WHEN status_id = 1 THEN NULL ELSE TIMESTAMP '2026-01-01 00:00:00' END AS end_date
FROM r
