SELECT b.board_id, b.manager_id, b.name AS team_name, CAST(b.created_at AS DATE) AS created_date,
    CAST(COALESCE(t.team_size, 0) AS BIGINT) AS team_size,
    COALESCE(c.current_plan, 'free') AS manager_plan
FROM stg_boards AS b
LEFT JOIN int_board_team_size AS t ON t.board_id = b.board_id
LEFT JOIN int_subscriptions_current AS c ON c.user_id = b.manager_id
