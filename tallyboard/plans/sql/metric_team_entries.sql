SELECT CAST(COUNT(*) FILTER (WHERE NOT is_self_entry) AS BIGINT) AS team_entries FROM fct_entries
