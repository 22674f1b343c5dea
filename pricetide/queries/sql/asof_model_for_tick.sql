SELECT tick_id, tick_ts, msg_id, window_end AS visible_from, (epoch_us(tick_ts) - epoch_us(publish_ts)) / 1e6 AS age_seconds
FROM campaign_ticks ASOF LEFT JOIN minute_winners ON tick_ts >= window_end
