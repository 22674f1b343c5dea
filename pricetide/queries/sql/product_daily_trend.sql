WITH daily AS (
    SELECT product_id, order_date::DATE AS order_day, sum(order_quantity)::BIGINT AS units
    FROM (SELECT DISTINCT * FROM order_lines) GROUP BY ALL
)
SELECT product_id, order_day, units,
       (SELECT sum(units) FROM daily e
        WHERE e.product_id = d.product_id AND e.order_day BETWEEN d.order_day - 6 AND d.order_day)::BIGINT AS units_7d,
       units - coalesce((SELECT units FROM daily e
                         WHERE e.product_id = d.product_id AND e.order_day = d.order_day - 7), 0) AS change_7d,
       (SELECT 1 + count(*) FROM daily e WHERE e.order_day = d.order_day AND e.units > d.units)::INTEGER AS day_rank
FROM daily d
