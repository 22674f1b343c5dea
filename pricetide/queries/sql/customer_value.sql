WITH spending AS (
    SELECT customer_id, count(DISTINCT order_id) AS orders, sum(line_value)::DOUBLE AS spent,
           max(order_date) AS last_order
    FROM priced_lines GROUP BY ALL
), favourites AS (
    SELECT customer_id, first(product_id ORDER BY units DESC, product_id) AS favourite_product
    FROM (SELECT customer_id, product_id, sum(order_quantity) AS units FROM priced_lines GROUP BY ALL)
    GROUP BY ALL
)
SELECT customer_id, coalesce(orders, 0) AS order_count, coalesce(spent, 0) AS revenue, last_order, favourite_product,
       rank() OVER (ORDER BY coalesce(orders, 0) DESC) AS frequency_rank
FROM customer_master LEFT JOIN spending USING (customer_id) LEFT JOIN favourites USING (customer_id)
