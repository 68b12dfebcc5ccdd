SELECT CAST(date_trunc('week', entry_date) AS DATE) AS metric_time__week,
    CAST(COUNT(*) FILTER (WHERE NOT is_self_entry) AS BIGINT) AS team_entries,
    CAST(COUNT(*) FILTER (WHERE NOT is_self_entry AND status = 'published') AS BIGINT)
        AS published_entries,
    CAST(COUNT(*) FILTER (WHERE is_first_entry AND status = 'published') AS BIGINT)
        AS feature_adoption
FROM fct_entries
GROUP BY 1
