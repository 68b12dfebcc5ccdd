SELECT entry_id, board_id, employee_id, manager_id, category, status, visibility, entry_date,
    is_self_entry, is_first_entry
FROM int_entries_enriched
