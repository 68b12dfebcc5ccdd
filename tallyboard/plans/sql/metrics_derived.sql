SELECT CAST(date_trunc('quarter', signup_date) AS DATE) AS metric_time__quarter,
    CAST(SUM(team_size) AS DOUBLE) / NULLIF(COUNT(DISTINCT manager_id), 0) AS avg_team_size
FROM dim_managers
GROUP BY 1
