WITH marked AS (
    SELECT *, publish_ts > lag(publish_ts) OVER (PARTITION BY customer_id ORDER BY publish_ts) + INTERVAL 360 SECOND AS after_pause
    FROM valid_sales
), counted AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY publish_ts) AS pauses FROM marked
)
SELECT customer_id, min(publish_ts) AS first_ts, max(publish_ts) AS last_ts, count(*) AS sales,
       sum(order_quantity)::BIGINT AS units, sum(product_price * order_quantity) AS order_value
FROM counted GROUP BY customer_id, pauses
