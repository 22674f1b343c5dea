WITH changes AS (
    SELECT *, lag(product_price) OVER (PARTITION BY product_id ORDER BY load_date) AS previous_price
    FROM daily_prices
    QUALIFY product_price IS DISTINCT FROM previous_price
)
SELECT product_id, load_date AS valid_from, lead(load_date) OVER (PARTITION BY product_id ORDER BY load_date) AS valid_to,
       product_price, previous_price
FROM changes
