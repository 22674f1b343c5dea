SELECT t.tick_id,
       live.msg_id AS live_msg_id, coalesce(l.sales, 0) AS live_sales, coalesce(l.total, 0) AS live_total,
       replay.msg_id AS replay_msg_id, coalesce(r.sales, 0) AS replay_sales, coalesce(r.total, 0) AS replay_total
FROM campaign_ticks t
ASOF LEFT JOIN on_time_winners live ON t.tick_ts >= live.window_end
ASOF LEFT JOIN minute_winners replay ON t.tick_ts >= replay.window_end
LEFT JOIN (SELECT tick_id, count(*) AS sales, sum(product_price) AS total FROM live_sales GROUP BY ALL) l
       ON l.tick_id = t.tick_id
LEFT JOIN (SELECT tick_id, count(*) AS sales, sum(product_price) AS total FROM replayed_sales GROUP BY ALL) r
       ON r.tick_id = t.tick_id
WHERE live.msg_id IS DISTINCT FROM replay.msg_id
