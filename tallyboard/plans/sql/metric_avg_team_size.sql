SELECT CAST(SUM(team_size) AS DOUBLE) / NULLIF(COUNT(DISTINCT manager_id), 0) AS avg_team_size
FROM dim_managers
