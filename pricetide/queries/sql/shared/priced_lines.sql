-- The value is a decimal so that its sums do not depend on the order of the rows.
SELECT DISTINCT *, (product_price * order_quantity)::DECIMAL(38, 14) AS line_value
FROM order_lines
WHERE isfinite(product_price)
