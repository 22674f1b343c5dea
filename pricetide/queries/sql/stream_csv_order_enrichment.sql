WITH lines AS (
    SELECT DISTINCT * EXCLUDE (line_id, load_date) FROM sound_orders
    WHERE line_id NOT IN (SELECT line_id FROM order_feed WHERE regexp_matches(csv_line, '[\r\n]'))
), customer_days AS (
    SELECT * FROM sound_customers QUALIFY row_id = max(row_id) OVER (PARTITION BY customer_id, load_date)
), product_days AS (
    SELECT * FROM sound_products QUALIFY row_id = max(row_id) OVER (PARTITION BY product_id, load_date)
)
SELECT l.*, coalesce(c.customer_name, m.customer_name) AS customer_name, coalesce(c.seed, m.seed) AS seed,
       coalesce(p.product_price, k.product_price) AS list_price
FROM lines l
ASOF LEFT JOIN customer_days c ON c.customer_id = l.customer_id AND l.order_date::DATE >= c.load_date
ASOF LEFT JOIN product_days p ON p.product_id = l.product_id AND l.order_date::DATE >= p.load_date
LEFT JOIN customer_master m ON m.customer_id = l.customer_id
LEFT JOIN product_catalog k ON k.product_id = l.product_id
