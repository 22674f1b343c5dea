-- The elements of the payloads that are lists.
SELECT msg_id, position, json_type(item) = 'ARRAY' AS is_list,
       is_list AND json_array_length(item) >= 11 AND json_type(item, '$[0]') = 'VARCHAR' AS is_full,
       item ->> '$[0]' AS customer_id, json_extract_string(item, '$[*]')[2:11] AS items
FROM (SELECT msg_id, unnest(json_extract(doc, '$[*]')) AS item,
             unnest(range(json_array_length(doc)::BIGINT)) AS position
      FROM parsed_models WHERE json_type(doc) = 'ARRAY')
