WITH moves AS (
    SELECT *, abs(multiplier - lag(multiplier) OVER (PARTITION BY customer_id, product_id ORDER BY publish_ts, msg_id)) AS step
    FROM message_multipliers
)
SELECT date_trunc('hour', publish_ts) AS hour_start, product_id, count(*) AS steps, count(*) FILTER (step > 0) AS moved,
       avg(step) AS mean_step, max(step) AS max_step
FROM moves WHERE step IS NOT NULL GROUP BY ALL
