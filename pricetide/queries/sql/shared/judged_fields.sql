-- Each delivered field with whether it is missing or does not have its type's form.
SELECT *, coalesce(raw_value, '') = '' AS missing,
       NOT missing AND NOT coalesce(CASE expected
           WHEN 'INTEGER' THEN regexp_full_match(raw_value, '-?[0-9]+') AND try_cast(raw_value AS BIGINT) IS NOT NULL
           WHEN 'FLOAT' THEN regexp_full_match(raw_value, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
                             AND isfinite(try_cast(raw_value AS DOUBLE))
           WHEN 'TIMESTAMP' THEN regexp_full_match(raw_value, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
                                 AND year(try_cast(raw_value[:10] AS DATE)) > 0
           ELSE true
       END, false) AS ill_typed
FROM delivered_fields
