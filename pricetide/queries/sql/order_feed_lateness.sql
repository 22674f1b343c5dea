SELECT load_date, (load_date - order_date::DATE)::INTEGER AS days_late, count(*) AS lines,
       sum(lines) OVER (PARTITION BY load_date ORDER BY days_late) / sum(lines) OVER (PARTITION BY load_date)
           AS share_by_then
FROM sound_orders
GROUP BY load_date, days_late
