SELECT line_id, f.load_date, fields[1] AS order_id, fields[2] AS customer_id, fields[3] AS product_id,
       try_cast(fields[4] AS DOUBLE) AS product_price, try_cast(fields[5] AS BIGINT) AS order_quantity,
       try_cast(fields[6] AS TIMESTAMPTZ) AS order_date
FROM order_records f
JOIN judged_records j ON j.table_name = 'orders' AND j.record_id = f.line_id AND NOT j.faulty
