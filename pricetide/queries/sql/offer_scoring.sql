SELECT tick_id, customer_id, product_id, multiplier, list_price * (1 - multiplier * 0.5) AS product_price
FROM active_offers WHERE sells
