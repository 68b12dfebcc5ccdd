WITH team_days AS (
    SELECT DISTINCT manager_id, entry_date FROM int_entries_enriched WHERE NOT is_self_entry AND manager_id IS NOT NULL
),
days AS (
    SELECT u.user_id AS manager_id, CAST(d.day AS DATE) AS day
    FROM stg_users AS u
    JOIN generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) AS d(day)
        ON d.day >= date_trunc('day', u.created_at)
    WHERE u.role = 'manager'
),
seen AS (
    SELECT d.manager_id, d.day, e.entry_date AS last_entry_at
    FROM days AS d ASOF LEFT JOIN team_days AS e ON e.manager_id = d.manager_id AND e.entry_date <= d.day
),
banded AS (
    SELECT *, CASE WHEN day - last_entry_at <= 14 THEN 'healthy' WHEN day - last_entry_at <= 30 THEN 'at_risk' ELSE 'churning' END AS band
    FROM seen
)
SELECT manager_id, day, last_entry_at, CAST(day - last_entry_at AS INTEGER) AS days_since_last_entry, band AS health_status,
    lag(band) OVER (PARTITION BY manager_id ORDER BY day) AS previous_status
FROM banded
