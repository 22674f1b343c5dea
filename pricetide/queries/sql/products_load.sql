SELECT * FROM sound_products
