SELECT DISTINCT e.entry_id, e.board_id, e.employee_id, e.created_by_user_id,
    (SELECT b.manager_id FROM stg_boards AS b WHERE b.board_id = e.board_id) AS manager_id,
    e.category, e.status, e.visibility, e.entry_date, e.created_at,
    EXISTS (
        SELECT 1 FROM stg_boards AS b WHERE b.board_id = e.board_id AND b.manager_id = e.employee_id
    ) AS is_self_entry,
    e.status = 'published' AND e.entry_id = (
        SELECT first(p.entry_id ORDER BY p.entry_date NULLS LAST, p.created_at NULLS LAST, p.entry_id)
        FROM stg_entries AS p
        WHERE p.status = 'published' AND p.employee_id IS NOT DISTINCT FROM e.employee_id
    ) AS is_first_entry
FROM stg_entries AS e
