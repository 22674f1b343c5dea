SELECT order_id, first(customer_id ORDER BY order_date, customer_id) AS customer_id, min(order_date) AS order_date,
       count(*) AS lines, count(DISTINCT product_id) AS products, sum(order_quantity)::BIGINT AS units,
       sum(line_value)::DOUBLE AS order_value,
       count(DISTINCT l.customer_id) = 1 AND count(DISTINCT l.order_date) = 1 AS consistent
FROM priced_lines l GROUP BY order_id
