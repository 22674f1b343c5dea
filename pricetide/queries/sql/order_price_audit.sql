SELECT order_day, l.product_id, p.product_price AS list_price, count(*) AS lines,
       count(*) FILTER (l.product_price < p.product_price) AS below_list,
       count(*) FILTER (l.product_price = p.product_price) AS at_list,
       count(*) FILTER (l.product_price > p.product_price) AS above_list
FROM (SELECT *, order_date::DATE AS order_day FROM order_lines WHERE isfinite(product_price)) l
ASOF LEFT JOIN daily_prices p ON p.product_id = l.product_id AND l.order_day >= p.load_date
GROUP BY ALL
