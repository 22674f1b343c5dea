SELECT msg_id, count(position) AS listed_rows, count(position) FILTER (NOT is_full) AS skipped_rows,
       count(DISTINCT r.customer_id) FILTER (is_full) AS customers,
       count(DISTINCT c.customer_id) FILTER (is_full) AS known,
       count(DISTINCT c.customer_id) FILTER (is_full AND seed > 100) AS reachable
FROM valid_models
LEFT JOIN payload_rows r USING (msg_id)
LEFT JOIN customer_master c ON c.customer_id = r.customer_id
GROUP BY msg_id
