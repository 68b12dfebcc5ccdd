SELECT s.date_day AS metric_time__day,
    CAST((
        SELECT COUNT(DISTINCT d.manager_id)
        FROM dim_managers AS d
        WHERE d.signup_date >= CAST(date_trunc('month', s.date_day) AS DATE)
          AND d.signup_date <= s.date_day
    ) AS BIGINT) AS new_managers_mtd
FROM time_spine AS s
