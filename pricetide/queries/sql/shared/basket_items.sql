SELECT DISTINCT order_id, product_id FROM order_lines SEMI JOIN product_catalog USING (product_id)
