SELECT l.*, p.product_name, p.product_price AS catalog_price
FROM order_lines l JOIN product_catalog p ON p.product_id = l.product_id
