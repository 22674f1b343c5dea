SELECT t.tick_id, t.day_factor,
       (SELECT count(*) FROM customer_master WHERE seed::DOUBLE * t.day_factor / 10 > 100) AS active,
       count(DISTINCT customer_id) AS buyers, count(customer_id) AS sales,
       coalesce(sum(list_price), 0) AS list_total, coalesce(sum(list_price * multiplier * 0.5), 0) AS discount_total
FROM campaign_ticks t LEFT JOIN active_offers o ON o.tick_id = t.tick_id AND o.sells
GROUP BY t.tick_id, t.day_factor
