WITH months AS (
    SELECT DISTINCT CAST(date_trunc('month', date_day) AS DATE) AS m FROM time_spine
)
SELECT months.m AS metric_time__month, CAST(COUNT(DISTINCT d.manager_id) AS BIGINT) AS new_managers_mtd
FROM months
LEFT JOIN dim_managers AS d ON CAST(date_trunc('month', d.signup_date) AS DATE) = months.m
GROUP BY months.m
