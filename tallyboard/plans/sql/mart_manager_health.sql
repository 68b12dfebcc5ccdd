SELECT m.manager_id, m.last_entry_at,
    (
        SELECT COUNT(*) FROM int_entries_enriched AS e
        WHERE e.manager_id = m.manager_id AND NOT e.is_self_entry AND e.entry_date >= DATE '2026-12-02'
    ) AS entries_30d,
    m.team_size, m.current_plan,
    CAST(DATE '2027-01-01' - m.last_entry_at AS INTEGER) AS days_since_last_entry,
    CASE WHEN m.last_entry_at >= DATE '2026-12-18' THEN 'healthy'
         WHEN m.last_entry_at >= DATE '2026-12-02' THEN 'at_risk'
         ELSE 'churning' END AS health_status
FROM dim_managers AS m
