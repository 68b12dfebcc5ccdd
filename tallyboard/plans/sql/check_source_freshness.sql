WITH newest AS (
    SELECT 'stg_users' AS source_table, MAX(updated_at) AS max_loaded_at FROM stg_users
    UNION ALL SELECT 'stg_boards', MAX(updated_at) FROM stg_boards
    UNION ALL SELECT 'stg_memberships', MAX(joined_at) FROM stg_memberships
    UNION ALL SELECT 'stg_entries', MAX(updated_at) FROM stg_entries
    UNION ALL SELECT 'stg_subscriptions', MAX(updated_at) FROM stg_subscriptions
    UNION ALL SELECT 'stg_announcements', MAX(updated_at) FROM stg_announcements
    UNION ALL SELECT 'stg_announcement_reactions', MAX(created_at) FROM stg_announcement_reactions
    UNION ALL SELECT 'stg_support_requests', MAX(created_at) FROM stg_support_requests
    UNION ALL SELECT 'stg_usage_events', MAX(created_at) FROM stg_usage_events
),
aged AS (
    SELECT source_table, max_loaded_at,
        CAST(date_diff('microsecond', max_loaded_at, TIMESTAMP '2027-01-01 12:00:00') AS DOUBLE)
            / 3600000000.0 AS age_hours
    FROM newest
)
SELECT source_table, max_loaded_at, age_hours,
    CASE WHEN age_hours IS NULL OR age_hours > 49 THEN 'error'
         WHEN age_hours > 25 THEN 'warn'
         ELSE 'pass' END AS status
FROM aged
