WITH booked AS (
    SELECT *, (SELECT coalesce(max(try_cast(order_id AS HUGEINT)), -1)
               FROM order_lines WHERE regexp_full_match(order_id, '[0-9]{1,30}'))
              + dense_rank() OVER (ORDER BY tick_ts, tick_id, customer_id) AS number
    FROM replayed_sales JOIN campaign_ticks USING (tick_id)
)
SELECT lpad(number::VARCHAR, greatest(9, length(number::VARCHAR))::INTEGER, '0') AS order_id,
       customer_id, product_id, product_price, tick_ts AS order_date
FROM booked
