SELECT 'customers' AS table_name, load_date, customer_id AS entity_id, count(*) AS records,
       count(DISTINCT (customer_name, customer_email, created_at, seed)) AS versions, max(row_id) AS last_row_id
FROM sound_customers GROUP BY load_date, customer_id HAVING versions > 1
UNION ALL
SELECT 'products', load_date, product_id, count(*), count(DISTINCT (product_name, product_price)) AS versions, max(row_id)
FROM sound_products GROUP BY load_date, product_id HAVING versions > 1
