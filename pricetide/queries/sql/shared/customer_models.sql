-- Each valid message's last full row per customer.
SELECT msg_id, publish_ts, customer_id, try_cast(arg_max(items, position) AS DOUBLE[]) AS multipliers
FROM payload_rows JOIN valid_models USING (msg_id)
WHERE is_full
GROUP BY ALL
