SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY multiplier DESC, product_id))::INTEGER AS offer_rank,
       customer_email, product_id, multiplier, product_price * (1 - multiplier * 0.5) AS offer_price
FROM campaign_model JOIN customer_master USING (customer_id) JOIN product_catalog USING (product_id)
WHERE customer_email <> '' AND isfinite(multiplier) AND multiplier > 0
QUALIFY offer_rank <= 3
