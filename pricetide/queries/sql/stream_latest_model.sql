SELECT window_start, msg_id, publish_ts, (SELECT count(*) FROM customer_models c WHERE c.msg_id = w.msg_id) AS customers
FROM on_time_winners w
WHERE window_end <= (SELECT max(publish_ts) FROM on_time_winners)
