WITH singles AS (SELECT product_id, count(*) AS baskets FROM basket_items GROUP BY ALL),
pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS together
    FROM basket_items a JOIN basket_items b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL
)
SELECT pairs.*, together / one.baskets AS confidence,
       confidence / (other.baskets / (SELECT count(DISTINCT order_id) FROM basket_items)) AS lift
FROM pairs
JOIN singles one ON one.product_id = pairs.product_id
JOIN singles other ON other.product_id = pairs.other_product_id
