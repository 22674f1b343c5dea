WITH winners AS (
    SELECT * FROM sound_orders
    QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY load_date DESC, line_id DESC) = 1
), changed AS (
    SELECT * FROM winners
    ANTI JOIN order_lines USING (order_id, customer_id, product_id, product_price, order_quantity, order_date)
)
SELECT order_id, product_id, customer_id, product_price, order_quantity, order_date,
       CASE WHEN stored IS NULL THEN 'inserted' ELSE 'updated' END AS action, coalesce(stored, 0) AS rows_replaced
FROM changed
LEFT JOIN (SELECT order_id, product_id, count(*) AS stored FROM order_lines GROUP BY ALL) USING (order_id, product_id)
