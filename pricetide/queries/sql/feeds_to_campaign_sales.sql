WITH products AS (
    SELECT * FROM (SELECT * FROM product_catalog UNION ALL BY NAME SELECT * FROM sound_products)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY load_date DESC NULLS LAST, row_id DESC) = 1
), offers AS (
    SELECT tick_id, day_factor, p.product_id, product_price,
           CASE WHEN m.customer_id IS NULL THEN 0.01::DOUBLE WHEN isfinite(m.multiplier) THEN m.multiplier END AS multiplier
    FROM campaign_ticks
    JOIN merged_customers c ON seed::DOUBLE * day_factor / 10 > 100
    JOIN products p ON true
    LEFT JOIN campaign_model m ON m.customer_id = c.customer_id AND m.product_id = p.product_id
)
SELECT tick_id, product_id, count(*) AS sales, sum(product_price * (1 - multiplier * 0.5)) AS price_total
FROM offers WHERE multiplier * day_factor >= 0.1::DOUBLE GROUP BY ALL
