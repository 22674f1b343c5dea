SELECT window_start, count(*) FILTER (late) AS late_messages, count(*) FILTER (NOT late) AS on_time_messages,
       max(epoch_us(arrival_ts) - epoch_us(window_end)) / 1e6 AS max_late_seconds,
       last(late ORDER BY publish_ts, msg_id) AS winner_lost
FROM valid_models GROUP BY window_start HAVING late_messages > 0
