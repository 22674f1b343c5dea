SELECT * EXCLUDE (reason, payload) FROM judged_models WHERE reason IS NULL
