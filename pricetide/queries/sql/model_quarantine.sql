SELECT msg_id, publish_ts, reason, payload FROM judged_models WHERE reason IS NOT NULL
