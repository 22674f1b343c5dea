SELECT dataset_name, table_name, position::INTEGER AS position, f.name AS column_name,
       CASE f.type WHEN 'INTEGER' THEN 'bigint' WHEN 'FLOAT' THEN 'double' ELSE lower(f.type) END AS data_type,
       f.mode IS NOT DISTINCT FROM 'REQUIRED' AS required, nullif(f.description, '') AS description
FROM (SELECT *, unnest(field_specs) AS f, generate_subscripts(field_specs, 1) AS position FROM accepted_specs)
