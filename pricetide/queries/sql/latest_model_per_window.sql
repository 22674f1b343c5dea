SELECT window_start, msg_id, publish_ts,
       (SELECT count(*) FROM valid_models v WHERE v.window_start = w.window_start) AS messages,
       (SELECT count(*) FROM customer_models c WHERE c.msg_id = w.msg_id) AS customers
FROM minute_winners w
