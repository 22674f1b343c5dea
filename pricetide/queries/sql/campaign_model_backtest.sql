WITH pairs AS (
    SELECT product_id, if(listed, multiplier, 0.01::DOUBLE) AS m, bought IS NOT NULL AS is_buyer
    FROM (SELECT customer_id, product_id FROM customer_master, product_catalog)
    LEFT JOIN (SELECT *, true AS listed FROM campaign_model) USING (customer_id, product_id)
    LEFT JOIN (SELECT DISTINCT customer_id, product_id, true AS bought FROM order_lines) USING (customer_id, product_id)
), ranked AS (
    SELECT product_id, is_buyer,
           rank() OVER (PARTITION BY product_id ORDER BY m) + (count(*) OVER (PARTITION BY product_id, m) - 1) / 2 AS place,
           avg(is_buyer::INTEGER) OVER (PARTITION BY product_id ORDER BY m DESC) AS share
    FROM pairs WHERE isfinite(m)
)
SELECT product_id, count(is_buyer) AS customers, count(*) FILTER (is_buyer) AS buyers,
       (avg(place) FILTER (is_buyer) - (buyers + 1) / 2) / nullif(customers - buyers, 0) AS auc,
       avg(share) FILTER (is_buyer) AS average_precision
FROM product_catalog LEFT JOIN ranked USING (product_id)
GROUP BY product_id
