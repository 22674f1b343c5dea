SELECT table_name, load_date, records, faulty, CASE WHEN faulty = 0 THEN records ELSE 0 END AS loaded,
       CASE WHEN faulty = 0 THEN 'loaded' ELSE 'failed' END AS status
FROM (SELECT table_name, load_date, count(*) AS records, count(*) FILTER (faulty) AS faulty FROM judged_records GROUP BY ALL)
