SELECT table_name, load_date, column_name, count(*) AS records, count(*) FILTER (missing) AS missing
FROM judged_fields
WHERE column_name <> 'customer_email'
GROUP BY table_name, load_date, column_name
