SELECT board_id FROM stg_boards WHERE manager_id IS NULL
