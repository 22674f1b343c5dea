WITH implied AS (
    SELECT sale_day, s.product_id,
           CASE WHEN p.product_price > 0 THEN 2 * (1 - s.product_price / p.product_price) END AS multiplier
    FROM (SELECT *, publish_ts::DATE AS sale_day FROM valid_sales) s
    ASOF LEFT JOIN daily_prices p ON p.product_id = s.product_id AND sale_day >= p.load_date
)
SELECT sale_day, product_id,
       CASE WHEN multiplier IS NULL THEN 'unlisted' WHEN abs(multiplier) < 1e-9 THEN 'list'
            WHEN abs(multiplier - 0.01::DOUBLE) < 1e-9 THEN 'default' WHEN multiplier >= 2 THEN 'giveaway'
            WHEN multiplier < 0 THEN 'markup' ELSE 'model' END AS pricing,
       count(*) AS sales, avg(multiplier) AS mean_multiplier
FROM implied
GROUP BY ALL
