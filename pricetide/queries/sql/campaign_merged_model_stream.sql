WITH versions AS (
    SELECT customer_id, window_end, msg_id
    FROM customer_models JOIN valid_models USING (msg_id, publish_ts)
    WHERE NOT late
    QUALIFY row_number() OVER (PARTITION BY customer_id, window_end ORDER BY publish_ts DESC, msg_id DESC) = 1
), audience AS (
    SELECT a.*, v.msg_id
    FROM (SELECT * FROM campaign_ticks JOIN customer_master ON seed::DOUBLE * day_factor / 10 > 100) a
    ASOF LEFT JOIN versions v ON a.customer_id = v.customer_id AND a.tick_ts >= v.window_end
)
SELECT tick_id, a.customer_id, p.product_id, a.msg_id AS model_msg_id,
       p.product_price * (1 - coalesce(m.multiplier, 0.01::DOUBLE) * 0.5) AS product_price
FROM audience a
JOIN product_catalog p ON true
LEFT JOIN message_multipliers m ON m.msg_id = a.msg_id AND m.customer_id = a.customer_id AND m.product_id = p.product_id
WHERE coalesce(m.multiplier, 0.01::DOUBLE) * day_factor >= 0.1::DOUBLE
