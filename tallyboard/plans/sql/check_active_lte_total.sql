WITH a AS (
    SELECT COUNT(*) FILTER (WHERE health_status <> 'churning') AS active_count FROM mart_manager_health
),
t AS (
    SELECT COUNT(*) AS total_count FROM dim_managers
)
SELECT CAST(a.active_count AS BIGINT) AS active_count, CAST(t.total_count AS BIGINT) AS total_count
FROM a, t
WHERE a.active_count > t.total_count
