WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)
SELECT doc_id,
    len([
        found FOR found IN regexp_extract_all(
            text, '((?i:password|passwd|secret|token|api_?key))["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2
        ) IF length(found) >= 6
    ]) AS n_assign,
    len(regexp_extract_all(text, 'AKIA[A-Z0-9]{16,}')) AS n_access,
    len(regexp_extract_all(text, '[0-9a-f]{24,}')) AS n_hex
FROM texts
