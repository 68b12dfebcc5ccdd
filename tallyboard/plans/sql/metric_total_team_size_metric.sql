SELECT CAST(SUM(team_size) AS BIGINT) AS total_team_size_metric FROM dim_managers
