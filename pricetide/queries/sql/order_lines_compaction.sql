SELECT *, order_date::DATE AS order_day, count(*) AS copies FROM order_lines GROUP BY ALL
