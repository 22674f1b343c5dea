SELECT customer_id, msg_id, publish_ts, multipliers FROM customer_models
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY publish_ts DESC, msg_id DESC) = 1
