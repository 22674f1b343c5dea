SELECT row_id, f.load_date, product_id, product_name, try_cast(product_price AS DOUBLE) AS product_price
FROM product_feed f
JOIN judged_records j ON j.table_name = 'products' AND j.record_id = f.row_id AND NOT j.faulty
