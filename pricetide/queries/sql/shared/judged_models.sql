-- Each model message once, with why it is invalid, its minute, and whether it came late.
SELECT msg_id, publish_ts, arrival_ts, payload, date_trunc('minute', publish_ts) AS window_start,
       window_start + INTERVAL 1 MINUTE AS window_end, arrival_ts >= window_end AS late,
       CASE WHEN doc IS NULL THEN 'malformed' WHEN bad_row THEN 'bad_row' WHEN bad_multiplier THEN 'bad_multiplier' END AS reason
FROM parsed_models
LEFT JOIN (
    SELECT msg_id, bool_or(NOT coalesce(is_list, false)) AS bad_row,
           bool_or(is_full AND len([x FOR x IN items IF regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
                                                    AND isfinite(try_cast(x AS DOUBLE))]) < 10) AS bad_multiplier
    FROM payload_rows GROUP BY msg_id
) USING (msg_id)
