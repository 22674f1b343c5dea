SELECT product_id, load_date, arg_max(product_price, row_id) AS product_price FROM sound_products GROUP BY ALL
