-- Shoppers sharing an e-mail key (trimmed, lower-cased) with another shopper.
WITH k AS (
    SELECT customer_id, lower(regexp_replace(email, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS email_key
    FROM shopper WHERE email IS NOT NULL
)
SELECT customer_id, email_key, group_size FROM (
    SELECT customer_id, email_key, count(*) OVER (PARTITION BY email_key) AS group_size FROM k WHERE email_key <> ''
) WHERE group_size > 1
