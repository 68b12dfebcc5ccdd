SELECT CAST(date_trunc('month', signup_date) AS DATE) AS metric_time__month,
    CAST(COUNT(*) FILTER (WHERE is_paying) AS BIGINT) AS paying_managers,
    CAST(COUNT(DISTINCT manager_id) AS BIGINT) AS total_managers,
    CAST(COUNT(*) FILTER (WHERE is_paying) AS DOUBLE) / NULLIF(COUNT(DISTINCT manager_id), 0)
        AS conversion_rate
FROM dim_managers
GROUP BY 1
