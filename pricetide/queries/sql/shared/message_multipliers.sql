SELECT msg_id, customer_id, printf('%02d', i) AS product_id, publish_ts, multipliers[i + 1] AS multiplier
FROM customer_models, range(10) AS products(i)
