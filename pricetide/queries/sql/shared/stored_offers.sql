-- Every customer and catalog product with the stored multiplier: 0.01 without a row, null if unusable.
SELECT c.customer_id, c.seed, p.product_id, p.product_price AS list_price,
       CASE WHEN m.customer_id IS NULL THEN 0.01::DOUBLE WHEN isfinite(m.multiplier) THEN m.multiplier END AS multiplier
FROM customer_master c
JOIN product_catalog p ON true
LEFT JOIN campaign_model m ON m.customer_id = c.customer_id AND m.product_id = p.product_id
