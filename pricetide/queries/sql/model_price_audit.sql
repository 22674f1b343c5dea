SELECT customer_id, product_id,
       CASE WHEN seed IS NULL THEN 'unknown_customer' WHEN product_price IS NULL THEN 'unknown_product'
            WHEN NOT coalesce(isfinite(multiplier), false) THEN 'unusable'
            WHEN multiplier >= 2 THEN 'giveaway' WHEN multiplier < 0 THEN 'negative' END AS finding,
       CASE WHEN finding IN ('giveaway', 'negative') THEN product_price * (1 - multiplier * 0.5) END AS sale_price
FROM campaign_model LEFT JOIN customer_master USING (customer_id) LEFT JOIN product_catalog USING (product_id)
WHERE finding IS NOT NULL
