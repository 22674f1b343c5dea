WITH arms AS (
    SELECT product_id, randomized, discounted, count(*) AS n, avg(order_quantity) AS units,
           var_samp(order_quantity) AS spread
    FROM (SELECT DISTINCT * FROM discount_offers WHERE order_quantity IS NOT NULL) GROUP BY ALL
)
SELECT p.product_id, coalesce(t.n, 0) + coalesce(c.n, 0) AS offers, c.units AS list_units,
       t.units - c.units AS effect_units, sqrt(t.spread / t.n + c.spread / c.n) AS standard_error,
       product_price * (0.75 * t.units - c.units) AS revenue_effect, s.units - l.units AS staff_difference
FROM product_catalog p
LEFT JOIN arms t ON t.product_id = p.product_id AND t.randomized AND t.discounted
LEFT JOIN arms c ON c.product_id = p.product_id AND c.randomized AND NOT c.discounted
LEFT JOIN arms s ON s.product_id = p.product_id AND NOT s.randomized AND s.discounted
LEFT JOIN arms l ON l.product_id = p.product_id AND NOT l.randomized AND NOT l.discounted
