WITH used AS (
    SELECT product_id, l.product_price AS paid, 1 - l.product_price / p.product_price AS x, order_quantity AS y
    FROM priced_lines l JOIN product_catalog p USING (product_id)
    WHERE order_quantity > 0 AND l.product_price > 0 AND l.product_price <= p.product_price AND isfinite(p.product_price)
), fits AS (
    SELECT product_id, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM used GROUP BY product_id HAVING count(DISTINCT paid) > 1
)
SELECT product_id, count(x) AS lines, intercept, slope, sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse
FROM product_catalog LEFT JOIN used USING (product_id) LEFT JOIN fits USING (product_id)
GROUP BY product_id, intercept, slope
