SELECT CAST(COUNT(*) FILTER (WHERE is_activated) AS BIGINT) AS active_managers FROM dim_managers
