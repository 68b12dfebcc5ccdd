WITH members AS (
    SELECT b.board_id, b.manager_id, COUNT(DISTINCT m.user_id) AS n
    FROM stg_boards AS b
    JOIN stg_memberships AS m
        ON m.board_id = b.board_id AND m.user_id <> b.manager_id
    GROUP BY b.board_id, b.manager_id
)
SELECT b.board_id, b.manager_id, CAST(COALESCE(members.n, 0) AS BIGINT) AS team_size
FROM stg_boards AS b
LEFT JOIN members
    ON members.board_id = b.board_id AND members.manager_id = b.manager_id
