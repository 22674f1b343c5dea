WITH states AS (
    SELECT customer_id, NULL::DATE AS load_date, customer_name, nullif(customer_email, '') AS customer_email, seed
    FROM customer_master
    UNION ALL
    (SELECT customer_id, load_date, customer_name, customer_email, seed FROM sound_customers
     QUALIFY row_number() OVER (PARTITION BY customer_id, load_date ORDER BY row_id DESC) = 1)
), starts AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY customer_id ORDER BY load_date NULLS FIRST)
    QUALIFY (customer_name, customer_email, seed) IS DISTINCT FROM lag((customer_name, customer_email, seed)) OVER w
)
SELECT customer_id, (row_number() OVER w)::INTEGER AS version, customer_name, customer_email, seed,
       load_date AS valid_from, lead(load_date) OVER w AS valid_to
FROM starts
WINDOW w AS (PARTITION BY customer_id ORDER BY load_date NULLS FIRST)
