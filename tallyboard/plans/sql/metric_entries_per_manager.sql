SELECT CAST((SELECT COUNT(*) FILTER (WHERE NOT is_self_entry) FROM fct_entries) AS DOUBLE)
    / NULLIF((SELECT COUNT(DISTINCT manager_id) FROM dim_managers), 0) AS entries_per_manager
