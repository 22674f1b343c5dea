SELECT * FROM valid_models
QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY publish_ts DESC, msg_id DESC) = 1
