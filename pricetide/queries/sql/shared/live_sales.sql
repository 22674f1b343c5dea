-- The campaign's sales under the on-time messages of the model topic.
SELECT tick_id, c.customer_id, p.product_id,
       p.product_price * (1 - coalesce(m.multiplier, 0.01::DOUBLE) * 0.5) AS product_price
FROM (SELECT * FROM campaign_ticks ASOF LEFT JOIN on_time_winners ON tick_ts >= window_end) t
JOIN customer_master c ON seed::DOUBLE * day_factor / 10 > 100
JOIN product_catalog p ON true
LEFT JOIN message_multipliers m ON m.msg_id = t.msg_id AND m.customer_id = c.customer_id AND m.product_id = p.product_id
WHERE coalesce(m.multiplier, 0.01::DOUBLE) * day_factor >= 0.1::DOUBLE
