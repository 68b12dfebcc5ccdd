SELECT CAST(COUNT(*) FILTER (WHERE NOT is_self_entry AND status = 'published') AS BIGINT)
    AS published_entries
FROM fct_entries
