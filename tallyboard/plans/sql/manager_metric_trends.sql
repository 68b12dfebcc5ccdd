WITH counted AS (
    SELECT u.user_id AS manager_id, k.metric, CAST(m.month AS DATE) AS month,
        COUNT(e.entry_id) FILTER (WHERE CASE k.metric
            WHEN 'team_entries' THEN NOT e.is_self_entry
            WHEN 'published_entries' THEN NOT e.is_self_entry AND e.status = 'published'
            ELSE e.is_first_entry AND e.status = 'published' END) AS value
    FROM stg_users AS u
    CROSS JOIN (VALUES ('team_entries'), ('published_entries'), ('feature_adoption')) AS k(metric)
    CROSS JOIN generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) AS m(month)
    LEFT JOIN fct_entries AS e ON e.manager_id = u.user_id AND date_trunc('month', e.entry_date) = m.month
    WHERE u.role = 'manager'
    GROUP BY 1, 2, 3
)
SELECT c.manager_id, c.metric, c.month, c.value, p.value AS previous_value, y.value AS year_ago_value,
    c.value - p.value AS change, (c.value - p.value) / nullif(p.value, 0) AS change_rate
FROM counted AS c
LEFT JOIN counted AS p ON p.manager_id = c.manager_id AND p.metric = c.metric AND p.month = c.month - INTERVAL 1 MONTH
LEFT JOIN counted AS y ON y.manager_id = c.manager_id AND y.metric = c.metric AND y.month = c.month - INTERVAL 1 YEAR
