-- Every record of the three feeds with whether it is faulty.
SELECT table_name, record_id, load_date, bool_or(ill_typed OR (missing AND column_name <> 'customer_email')) AS faulty
FROM judged_fields
GROUP BY ALL
UNION ALL
SELECT 'orders', line_id, load_date, true FROM order_records WHERE fields IS NULL
