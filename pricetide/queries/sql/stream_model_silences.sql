SELECT publish_ts AS silent_from, lead(publish_ts) OVER (ORDER BY publish_ts) AS silent_to,
       (epoch_us(silent_to) - epoch_us(publish_ts)) / 1e6 AS seconds, last_msg_id
FROM (SELECT publish_ts, max(msg_id) AS last_msg_id FROM valid_models WHERE NOT late GROUP BY ALL)
QUALIFY seconds > 360
