SELECT u.user_id AS manager_id, u.email, CAST(u.created_at AS DATE) AS signup_date,
    COALESCE((SELECT s.current_plan FROM int_subscriptions_current AS s WHERE s.user_id = u.user_id), 'free') AS current_plan,
    EXISTS (SELECT 1 FROM int_subscriptions_current AS s WHERE s.user_id = u.user_id AND s.is_paying) AS is_paying,
    (SELECT CAST(COALESCE(SUM(b.team_size), 0) AS BIGINT) FROM int_board_team_size AS b WHERE b.manager_id = u.user_id) AS team_size,
    EXISTS (
        SELECT 1 FROM int_entries_enriched AS e
        WHERE e.manager_id = u.user_id AND NOT e.is_self_entry AND e.status = 'published'
    ) AS is_activated,
    (SELECT MAX(e.entry_date) FROM int_entries_enriched AS e WHERE e.manager_id = u.user_id AND NOT e.is_self_entry) AS last_entry_at,
    (SELECT COUNT(*) FROM int_entries_enriched AS e WHERE e.manager_id = u.user_id AND NOT e.is_self_entry) AS entry_count
FROM stg_users AS u
WHERE u.role = 'manager'
