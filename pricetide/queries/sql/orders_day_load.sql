SELECT * EXCLUDE (load_date) FROM sound_orders WHERE load_date = DATE '2024-07-03'
