SELECT customer_id, [coalesce(stored[printf('%02d', i)], 0.01::DOUBLE) FOR i IN range(10)] AS multipliers
FROM (
    SELECT customer_id, map(list(product_id), list(multiplier)) AS stored
    FROM campaign_model
    WHERE regexp_full_match(product_id, '0[0-9]')
    GROUP BY customer_id
    HAVING bool_and(coalesce(isfinite(multiplier), false))
)
