-- Shoppers grouped transitively through shared e-mail keys and shared addresses.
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
comp AS (SELECT src AS customer_id, min(dst) AS entity_id FROM reach GROUP BY src)
SELECT customer_id, entity_id, count(*) OVER (PARTITION BY entity_id) AS entity_size FROM comp
