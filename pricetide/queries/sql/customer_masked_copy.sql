SELECT new_id AS customer_id, 'Cliente ' || new_id AS customer_name,
       CASE WHEN seed < 75 THEN 'cliente_' || new_id || '@example.com' END AS customer_email,
       TIMESTAMPTZ '2025-05-01 00:00:00+00' AS created_at, seed
FROM (SELECT printf('%06d', row_number() OVER (ORDER BY customer_id) - 1) AS new_id, seed FROM customer_master)
