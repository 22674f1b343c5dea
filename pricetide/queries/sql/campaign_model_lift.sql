SELECT product_id, count(*) FILTER (sells AND NOT by_default) AS gained, count(*) FILTER (by_default AND NOT sells) AS lost,
       count(*) FILTER (sells AND by_default) AS kept,
       coalesce(sum(list_price * (1 - multiplier * 0.5)) FILTER (sells), 0) AS model_total,
       coalesce(sum(list_price * (1 - 0.01::DOUBLE * 0.5)) FILTER (by_default), 0) AS default_total
FROM product_catalog
LEFT JOIN (SELECT *, 0.01::DOUBLE * day_factor >= 0.1::DOUBLE AS by_default FROM active_offers) USING (product_id)
GROUP BY product_id
