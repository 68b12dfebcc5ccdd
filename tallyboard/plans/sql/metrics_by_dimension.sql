SELECT category, status,
    CAST(COUNT(*) FILTER (WHERE NOT is_self_entry) AS BIGINT) AS team_entries,
    CAST(COUNT(*) FILTER (WHERE NOT is_self_entry AND status = 'published') AS BIGINT)
        AS published_entries,
    CAST(COUNT(DISTINCT entry_id) AS BIGINT) AS total_entry_count
FROM fct_entries
GROUP BY category, status
