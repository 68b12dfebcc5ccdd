SELECT CAST(COUNT(*) FILTER (WHERE is_first_entry AND status = 'published') AS BIGINT)
    AS feature_adoption
FROM fct_entries
