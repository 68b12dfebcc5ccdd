SELECT CAST(COUNT(*) FILTER (WHERE is_paying) AS DOUBLE) / NULLIF(COUNT(DISTINCT manager_id), 0)
    AS conversion_rate
FROM dim_managers
