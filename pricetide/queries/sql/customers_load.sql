SELECT * EXCLUDE (load_date) FROM sound_customers
