-- The order feed's records with their six unquoted fields, or null if the line is misshapen.
SELECT line_id, load_date, csv_line,
       CASE WHEN regexp_full_match(csv_line || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),){6}') THEN
           [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
       END AS fields
FROM order_feed
WHERE csv_line NOT IN ('', 'order_id,customer_id,product_id,product_price,order_quantity,order_date')
