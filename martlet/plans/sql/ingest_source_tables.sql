-- Rows read per source table.
SELECT 'country' AS table_name, count(*) AS rows_read FROM country
UNION ALL
SELECT 'book_language' AS table_name, count(*) AS rows_read FROM book_language
UNION ALL
SELECT 'shipping_method' AS table_name, count(*) AS rows_read FROM shipping_method
UNION ALL
SELECT 'author' AS table_name, count(*) AS rows_read FROM author
UNION ALL
SELECT 'book' AS table_name, count(*) AS rows_read FROM book
UNION ALL
SELECT 'book_author' AS table_name, count(*) AS rows_read FROM book_author
UNION ALL
SELECT 'shopper' AS table_name, count(*) AS rows_read FROM shopper
UNION ALL
SELECT 'address' AS table_name, count(*) AS rows_read FROM address
UNION ALL
SELECT 'customer_address' AS table_name, count(*) AS rows_read FROM customer_address
UNION ALL
SELECT 'cust_order' AS table_name, count(*) AS rows_read FROM cust_order
UNION ALL
SELECT 'order_line' AS table_name, count(*) AS rows_read FROM order_line
UNION ALL
SELECT 'order_history' AS table_name, count(*) AS rows_read FROM order_history
