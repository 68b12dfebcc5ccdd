SELECT s.date_day AS metric_time__day, e.n AS team_entries
FROM time_spine AS s
LEFT JOIN (
    SELECT entry_date, CAST(COUNT(*) FILTER (WHERE NOT is_self_entry) AS BIGINT) AS n
    FROM fct_entries
    GROUP BY entry_date
) AS e ON e.entry_date = s.date_day
