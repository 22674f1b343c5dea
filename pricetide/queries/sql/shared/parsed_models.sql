-- Each model message once, with its JSON if that is strict. DuckDB alone would take NaN and trailing commas.
SELECT *, CASE WHEN json_valid(payload)
                AND NOT regexp_matches(regexp_replace(payload, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]')
          THEN payload::JSON END AS doc
FROM (SELECT DISTINCT * FROM model_messages)
