WITH e AS (
    SELECT CAST(date_trunc('month', entry_date) AS DATE) AS m,
        COUNT(*) FILTER (WHERE NOT is_self_entry) AS te,
        COUNT(*) FILTER (WHERE NOT is_self_entry AND status = 'published') AS pe
    FROM fct_entries
    GROUP BY 1
),
d AS (
    SELECT CAST(date_trunc('month', signup_date) AS DATE) AS m, COUNT(DISTINCT manager_id) AS tm
    FROM dim_managers
    GROUP BY 1
)
SELECT COALESCE(e.m, d.m) AS metric_time__month,
    CAST(e.te AS BIGINT) AS team_entries,
    CAST(e.pe AS BIGINT) AS published_entries,
    CAST(d.tm AS BIGINT) AS total_managers,
    CAST(e.te AS DOUBLE) / NULLIF(d.tm, 0) AS entries_per_manager,
    CAST(e.pe AS DOUBLE) / NULLIF(d.tm, 0) AS team_adoption_rate
FROM e
FULL OUTER JOIN d ON e.m IS NOT DISTINCT FROM d.m
