-- Each frequent set, with the orders that hold it, grows by one greater product at a time.
WITH RECURSIVE total AS (SELECT count(DISTINCT order_id) AS n FROM basket_items),
frequent(product_ids, order_ids) AS (
    SELECT []::VARCHAR[], list(DISTINCT order_id) FROM basket_items
    UNION ALL
    SELECT list_append(product_ids, product_id), list(order_id)
    FROM (SELECT product_ids, unnest(order_ids) AS order_id FROM frequent) JOIN basket_items USING (order_id)
    WHERE len(product_ids) = 0 OR product_id > product_ids[-1]
    GROUP BY 1
    HAVING count(*) >= 2 AND count(*) * 200 >= (SELECT n FROM total)
)
SELECT product_ids, len(product_ids)::INTEGER AS set_size, len(order_ids) AS baskets,
       baskets / (SELECT n FROM total) AS support
FROM frequent
WHERE set_size > 0
