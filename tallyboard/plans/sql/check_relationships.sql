SELECT e.entry_id, e.board_id
FROM stg_entries AS e
WHERE e.board_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_boards AS b WHERE b.board_id = e.board_id)
