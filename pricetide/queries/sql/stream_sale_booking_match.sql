WITH bookings AS (
    SELECT customer_id, product_id, order_quantity, publish_ts, order_id, order_date AS booked_at
    FROM (SELECT DISTINCT customer_id, product_id, order_quantity, publish_ts FROM valid_sales)
    JOIN (SELECT DISTINCT * FROM order_lines) USING (customer_id, product_id, order_quantity)
    WHERE order_date BETWEEN publish_ts AND publish_ts + INTERVAL 1 HOUR
    QUALIFY row_number() OVER (PARTITION BY customer_id, product_id, order_quantity, publish_ts
                               ORDER BY order_date, order_id) = 1
)
SELECT msg_id, publish_ts, customer_id, product_id, order_id, booked_at
FROM valid_sales LEFT JOIN bookings USING (customer_id, product_id, order_quantity, publish_ts)
