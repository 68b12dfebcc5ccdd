SELECT CAST(COUNT(*) FILTER (WHERE is_paying) AS BIGINT) AS paying_managers FROM dim_managers
