-- The first acceptable request for each table.
SELECT * FROM table_specs
WHERE regexp_full_match(dataset_name, '[a-z][a-z0-9_]*') AND regexp_full_match(table_name, '[a-z][a-z0-9_]*')
  AND len(field_specs) > 0
  AND len(field_specs) = list_unique([
      f.name FOR f IN field_specs
      IF regexp_full_match(f.name, '[a-z][a-z0-9_]*') AND f.type IN ('STRING', 'INTEGER', 'FLOAT', 'TIMESTAMP')
         AND coalesce(f.mode, 'NULLABLE') IN ('REQUIRED', 'NULLABLE')])
QUALIFY row_number() OVER (PARTITION BY dataset_name, table_name ORDER BY spec_id) = 1
