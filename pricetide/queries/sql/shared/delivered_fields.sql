-- Every field of every well-shaped record of the three feeds, as text.
SELECT 'customers' AS table_name, row_id AS record_id, load_date,
       unnest(['customer_id', 'customer_name', 'customer_email', 'created_at', 'seed']) AS column_name,
       unnest(['STRING', 'STRING', 'STRING', 'TIMESTAMP', 'INTEGER']) AS expected,
       unnest([customer_id, customer_name, customer_email, created_at, seed]) AS raw_value
FROM customer_feed
UNION ALL
SELECT 'products', row_id, load_date,
       unnest(['product_id', 'product_name', 'product_price']),
       unnest(['STRING', 'STRING', 'FLOAT']),
       unnest([product_id, product_name, product_price])
FROM product_feed
UNION ALL
SELECT 'orders', line_id, load_date,
       unnest(['order_id', 'customer_id', 'product_id', 'product_price', 'order_quantity', 'order_date']),
       unnest(['STRING', 'STRING', 'STRING', 'FLOAT', 'INTEGER', 'TIMESTAMP']),
       unnest(fields)
FROM order_records
WHERE fields IS NOT NULL
