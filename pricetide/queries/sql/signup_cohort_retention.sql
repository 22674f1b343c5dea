WITH cohorts AS (
    SELECT customer_id, date_trunc('month', created_at)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM customer_master
)
SELECT cohort_month, date_diff('month', cohort_month, date_trunc('month', order_date)::DATE)::INTEGER AS month_offset,
       cohort_size, count(DISTINCT customer_id) AS buyers, buyers / cohort_size AS retention
FROM cohorts JOIN order_lines USING (customer_id)
WHERE month_offset >= 0
GROUP BY cohort_month, month_offset, cohort_size
