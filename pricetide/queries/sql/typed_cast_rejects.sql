SELECT table_name, record_id, column_name, expected, raw_value FROM judged_fields WHERE ill_typed
UNION ALL
SELECT 'orders', line_id, 'csv_line', 'CSV', csv_line FROM order_records WHERE fields IS NULL
