SELECT valid_from, customer_id, product_id, valid_to, msg_id, multiplier
FROM (SELECT msg_id, window_end AS valid_from, lead(window_end) OVER (ORDER BY window_end) AS valid_to FROM minute_winners)
JOIN message_multipliers USING (msg_id)
