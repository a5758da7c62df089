-- Shipping-method dimension after a first load: surrogate key = rank of method_id.
SELECT row_number() OVER (ORDER BY method_id) AS shipping_sk, method_id, method_name, cost FROM shipping_method
