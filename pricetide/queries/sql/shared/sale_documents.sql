-- Each sale message once, parsed if it is strict JSON. DuckDB alone would take NaN and trailing commas.
SELECT DISTINCT msg_id, publish_ts,
       CASE WHEN json_valid(payload)
             AND NOT regexp_matches(regexp_replace(payload, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]')
       THEN payload::JSON END AS doc
FROM sale_messages
