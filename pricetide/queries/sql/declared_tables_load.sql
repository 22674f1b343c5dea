WITH objects AS (
    SELECT msg_id, doc FROM sale_documents
    WHERE json_type(doc) = 'OBJECT' AND len(json_keys(doc)) = list_unique(json_keys(doc))
), declared AS (
    SELECT dataset_name, table_name, unnest(field_specs, recursive := true) FROM accepted_specs
), offered AS (
    SELECT d.*, r.record_id, raw_value, true AS right_kind
    FROM declared d
    JOIN (SELECT DISTINCT table_name, record_id FROM delivered_fields) r USING (table_name)
    LEFT JOIN delivered_fields f ON (f.table_name, f.record_id, f.column_name) = (d.table_name, r.record_id, d.name)
    WHERE dataset_name = 'raw_data'
    UNION ALL
    SELECT d.*, msg_id, doc ->> name, (json_type(doc, name) = 'VARCHAR') = (type IN ('STRING', 'TIMESTAMP'))
    FROM declared d, objects WHERE dataset_name = 'campaign_data' AND table_name = 'sale_events'
), typed AS (
    SELECT *, if(right_kind, nullif(raw_value, ''), NULL) AS v,
           CASE WHEN type = 'STRING' THEN v END AS string_value,
           CASE WHEN type = 'INTEGER' AND regexp_full_match(v, '-?[0-9]+') THEN try_cast(v AS BIGINT) END AS integer_value,
           CASE WHEN type = 'FLOAT' AND regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
                 AND isfinite(try_cast(v AS DOUBLE)) THEN try_cast(v AS DOUBLE) END AS float_value,
           CASE WHEN type = 'TIMESTAMP' AND regexp_full_match(v, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
                 AND year(try_cast(v[:10] AS DATE)) > 0 THEN try_cast(v AS TIMESTAMPTZ) END AS timestamp_value
    FROM offered
)
SELECT dataset_name, table_name, record_id, name AS column_name, string_value, integer_value, float_value, timestamp_value
FROM typed
QUALIFY bool_and(
    CASE WHEN coalesce(raw_value, '') = '' THEN mode IS DISTINCT FROM 'REQUIRED'
    ELSE concat(string_value, integer_value, float_value, timestamp_value) <> '' END
) OVER (PARTITION BY table_name, record_id)
