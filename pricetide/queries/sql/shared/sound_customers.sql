SELECT row_id, f.load_date, customer_id, customer_name, nullif(customer_email, '') AS customer_email,
       try_cast(created_at AS TIMESTAMPTZ) AS created_at, try_cast(seed AS BIGINT) AS seed
FROM customer_feed f
JOIN judged_records j ON j.table_name = 'customers' AND j.record_id = f.row_id AND NOT j.faulty
