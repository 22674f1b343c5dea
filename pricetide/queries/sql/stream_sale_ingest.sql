SELECT s.*, p.product_price AS catalog_price FROM valid_sales s LEFT JOIN product_catalog p ON p.product_id = s.product_id
