SELECT time_bucket(INTERVAL 360 SECOND, publish_ts) AS window_start, product_id, count(*) AS sales,
       sum(order_quantity)::BIGINT AS units, sum(product_price * order_quantity) AS revenue
FROM valid_sales GROUP BY ALL
