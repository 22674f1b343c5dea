SELECT b.customer_id, b.product_id, lines,
       CASE WHEN m.customer_id IS NULL THEN 0.01::DOUBLE WHEN isfinite(m.multiplier) THEN m.multiplier END AS multiplier,
       CASE WHEN m.customer_id IS NOT NULL THEN 'model'
            WHEN b.customer_id IN (SELECT customer_id FROM campaign_model) THEN 'product_default'
            ELSE 'customer_default' END AS source
FROM (SELECT customer_id, product_id, count(*) AS lines FROM order_lines GROUP BY ALL) b
LEFT JOIN campaign_model m ON m.customer_id = b.customer_id AND m.product_id = b.product_id
