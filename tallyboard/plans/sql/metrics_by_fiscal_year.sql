SELECT make_date(CASE WHEN month(entry_date) >= 4 THEN year(entry_date) ELSE year(entry_date) - 1 END, 4, 1)
        AS fiscal_year_start,
    CAST(COUNT(*) FILTER (WHERE NOT is_self_entry) AS BIGINT) AS team_entries,
    CAST(COUNT(*) FILTER (WHERE NOT is_self_entry AND status = 'published') AS BIGINT)
        AS published_entries
FROM fct_entries
GROUP BY 1
