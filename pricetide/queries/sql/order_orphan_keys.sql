WITH known AS (
    SELECT 'customer_id' AS column_name, customer_id AS id FROM customer_master
    UNION ALL SELECT 'product_id', product_id FROM product_catalog
), used AS (
    SELECT 'customer_id' AS column_name, customer_id AS id, 6 AS width, order_date FROM order_lines
    UNION ALL SELECT 'product_id', product_id, 2, order_date FROM order_lines
), orphans AS (
    SELECT column_name, id AS orphan_id, width, count(*) AS lines, min(order_date) AS first_seen, max(order_date) AS last_seen
    FROM used ANTI JOIN known USING (column_name, id) GROUP BY ALL
)
SELECT o.* EXCLUDE (width), k.id AS repaired_id
FROM orphans o
LEFT JOIN known k ON k.column_name = o.column_name AND regexp_full_match(orphan_id, '[0-9]+')
                 AND k.id = repeat('0', width - length(orphan_id)) || orphan_id
