SELECT 'customers' AS table_name, nullif(customer_id, '') AS customer_id, nullif(customer_name, '') AS customer_name,
       nullif(customer_email, '') AS customer_email, date_trunc('second', created_at) AS created_at, seed
FROM customer_master
UNION ALL BY NAME
SELECT 'products' AS table_name, nullif(product_id, '') AS product_id, nullif(product_name, '') AS product_name, product_price
FROM product_catalog
UNION ALL BY NAME
SELECT 'orders' AS table_name, nullif(order_id, '') AS order_id, nullif(customer_id, '') AS customer_id,
       nullif(product_id, '') AS product_id, product_price, order_quantity, date_trunc('second', order_date) AS order_date
FROM order_lines
