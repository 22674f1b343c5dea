SELECT customer_id, count(*) AS lines, (SELECT count(*) FROM order_lines) AS total_lines
FROM order_lines GROUP BY customer_id HAVING count(*) * 500 >= (SELECT count(*) FROM order_lines)
