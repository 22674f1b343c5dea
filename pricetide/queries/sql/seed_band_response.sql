SELECT seed - (seed % 25 + 25) % 25 AS seed_band, coalesce(customer_email, '') <> '' AS has_email, count(*) AS customers,
       count(*) FILTER (orders > 0) AS buyers, avg(orders) AS mean_orders, median(orders) AS median_orders
FROM (SELECT customer_id, seed, customer_email, count(DISTINCT order_id) AS orders
      FROM customer_master LEFT JOIN order_lines USING (customer_id) GROUP BY ALL)
GROUP BY ALL
