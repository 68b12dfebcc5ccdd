SELECT
    id AS announcement_id,
    "boardId" AS board_id,
    "createdByUserId" AS created_by_user_id,
    title,
    message,
    CAST("createdAt" AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at,
    CAST("updatedAt" AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at
FROM announcements
