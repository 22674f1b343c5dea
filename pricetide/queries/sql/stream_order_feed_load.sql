SELECT DISTINCT * EXCLUDE (line_id, load_date) FROM sound_orders
