WITH ticks AS (
    SELECT day + to_seconds(360 * turn) AS tick_ts
    FROM (SELECT DISTINCT date_trunc('day', publish_ts) AS day FROM model_messages), range(240) AS turns(turn)
)
SELECT tick_ts, row_number() OVER (ORDER BY tick_ts) - 1 AS tick_no, count(DISTINCT msg_id) AS messages
FROM ticks LEFT JOIN model_messages ON publish_ts >= tick_ts - INTERVAL 360 SECOND AND publish_ts < tick_ts
GROUP BY tick_ts
