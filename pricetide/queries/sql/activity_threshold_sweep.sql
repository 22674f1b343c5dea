WITH per_customer AS (
    SELECT customer_id, day_factor, count(*) AS sales
    FROM stored_offers JOIN range(1, 11) AS factors(day_factor) ON multiplier * day_factor >= 0.1::DOUBLE
    GROUP BY ALL
)
SELECT threshold::BIGINT AS threshold, factors.day_factor, count(c.customer_id) AS active, count(s.sales) AS buyers,
       coalesce(sum(s.sales), 0)::BIGINT AS sales
FROM (VALUES (0), (25), (50), (75), (100), (150)) AS thresholds(threshold)
JOIN range(1, 11) AS factors(day_factor) ON true
LEFT JOIN customer_master c ON seed::DOUBLE * factors.day_factor / 10 > threshold
LEFT JOIN per_customer s ON s.customer_id = c.customer_id AND s.day_factor = factors.day_factor
GROUP BY threshold, factors.day_factor
