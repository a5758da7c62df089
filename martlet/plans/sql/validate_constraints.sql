-- Violations per key, not-null and reference constraint of the sources.
SELECT constraint_name, CAST(violations AS BIGINT) AS violations FROM (
SELECT 'pk_author' AS constraint_name, (SELECT count(*) FROM author) - (SELECT count(*) FROM (SELECT DISTINCT author_id FROM author WHERE author_id IS NOT NULL)) AS violations
UNION ALL
SELECT 'pk_book' AS constraint_name, (SELECT count(*) FROM book) - (SELECT count(*) FROM (SELECT DISTINCT book_id FROM book WHERE book_id IS NOT NULL)) AS violations
UNION ALL
SELECT 'pk_shopper' AS constraint_name, (SELECT count(*) FROM shopper) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM shopper WHERE customer_id IS NOT NULL)) AS violations
UNION ALL
SELECT 'pk_address' AS constraint_name, (SELECT count(*) FROM address) - (SELECT count(*) FROM (SELECT DISTINCT address_id FROM address WHERE address_id IS NOT NULL)) AS violations
UNION ALL
SELECT 'pk_cust_order' AS constraint_name, (SELECT count(*) FROM cust_order) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM cust_order WHERE order_id IS NOT NULL)) AS violations
UNION ALL
SELECT 'pk_order_line' AS constraint_name, (SELECT count(*) FROM order_line) - (SELECT count(*) FROM (SELECT DISTINCT line_id FROM order_line WHERE line_id IS NOT NULL)) AS violations
UNION ALL
SELECT 'pk_order_history' AS constraint_name, (SELECT count(*) FROM order_history) - (SELECT count(*) FROM (SELECT DISTINCT history_id FROM order_history WHERE history_id IS NOT NULL)) AS violations
UNION ALL
SELECT 'pk_book_author' AS constraint_name, (SELECT count(*) FROM book_author) - (SELECT count(*) FROM (SELECT DISTINCT book_id, author_id FROM book_author WHERE book_id IS NOT NULL AND author_id IS NOT NULL)) AS violations
UNION ALL
SELECT 'pk_customer_address' AS constraint_name, (SELECT count(*) FROM customer_address) - (SELECT count(*) FROM (SELECT DISTINCT customer_id, address_id FROM customer_address WHERE customer_id IS NOT NULL AND address_id IS NOT NULL)) AS violations
UNION ALL
SELECT 'nn_order_history', count(*) FILTER (WHERE order_id IS NULL OR status_id IS NULL OR status_date IS NULL) FROM order_history
UNION ALL
SELECT 'fk_book_language_id', count(*) FROM book x WHERE x.language_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM book_language y WHERE y.language_id = x.language_id)
UNION ALL
SELECT 'fk_book_author_book_id', count(*) FROM book_author x WHERE x.book_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM book y WHERE y.book_id = x.book_id)
UNION ALL
SELECT 'fk_book_author_author_id', count(*) FROM book_author x WHERE x.author_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM author y WHERE y.author_id = x.author_id)
UNION ALL
SELECT 'fk_address_country_id', count(*) FROM address x WHERE x.country_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM country y WHERE y.country_id = x.country_id)
UNION ALL
SELECT 'fk_customer_address_customer_id', count(*) FROM customer_address x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shopper y WHERE y.customer_id = x.customer_id)
UNION ALL
SELECT 'fk_customer_address_address_id', count(*) FROM customer_address x WHERE x.address_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM address y WHERE y.address_id = x.address_id)
UNION ALL
SELECT 'fk_cust_order_customer_id', count(*) FROM cust_order x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shopper y WHERE y.customer_id = x.customer_id)
UNION ALL
SELECT 'fk_cust_order_shipping_method_id', count(*) FROM cust_order x WHERE x.shipping_method_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shipping_method y WHERE y.method_id = x.shipping_method_id)
UNION ALL
SELECT 'fk_order_line_order_id', count(*) FROM order_line x WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cust_order y WHERE y.order_id = x.order_id)
UNION ALL
SELECT 'fk_order_line_book_id', count(*) FROM order_line x WHERE x.book_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM book y WHERE y.book_id = x.book_id)
UNION ALL
SELECT 'fk_order_history_order_id', count(*) FROM order_history x WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cust_order y WHERE y.order_id = x.order_id)
)
