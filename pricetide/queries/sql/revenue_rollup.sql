SELECT ['month_product', 'month', 'product', 'total'][grouping(month_start, product_id) + 1] AS level, month_start, product_id,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS buyers,
       sum(order_quantity)::BIGINT AS units, sum(line_value)::DOUBLE AS revenue
FROM (SELECT *, date_trunc('month', order_date)::DATE AS month_start FROM priced_lines)
GROUP BY CUBE (month_start, product_id)
HAVING count(*) > 0
