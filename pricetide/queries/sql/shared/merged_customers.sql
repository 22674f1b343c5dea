-- The customer table after each id's last sound record has replaced or added its row.
SELECT * EXCLUDE (row_id)
FROM (SELECT * FROM customer_master UNION ALL BY NAME SELECT * FROM sound_customers)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_date DESC NULLS LAST, row_id DESC) = 1
