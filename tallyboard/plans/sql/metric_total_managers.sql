SELECT CAST(COUNT(DISTINCT manager_id) AS BIGINT) AS total_managers FROM dim_managers
