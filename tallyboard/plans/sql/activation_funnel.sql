SELECT CAST(date_trunc('month', m.signup_date) AS DATE) AS signup_month, COUNT(*) AS managers,
    COUNT(*) FILTER (WHERE m.manager_id IN (SELECT manager_id FROM stg_boards)) AS with_board,
    COUNT(*) FILTER (WHERE m.team_size > 0) AS with_team,
    COUNT(*) FILTER (WHERE m.is_activated) AS activated,
    COUNT(*) FILTER (WHERE m.is_paying) AS paying,
    CAST(median(e.first_date - m.signup_date) AS DOUBLE) AS median_days_to_activation
FROM dim_managers AS m
LEFT JOIN (
    SELECT manager_id, MIN(entry_date) AS first_date FROM int_entries_enriched
    WHERE status = 'published' AND NOT is_self_entry GROUP BY manager_id
) AS e ON e.manager_id = m.manager_id
GROUP BY 1
