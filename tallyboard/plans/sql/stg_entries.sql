SELECT
    id AS entry_id,
    "boardId" AS board_id,
    "employeeId" AS employee_id,
    "createdByUserId" AS created_by_user_id,
    visibility,
    category,
    title,
    description,
    CAST("entryDate" AS DATE) AS entry_date,
    status,
    "certificationUrl" AS certification_url,
    "goalTag" AS goal_tag,
    "managerNote" AS manager_note,
    CAST("createdAt" AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at,
    CAST("updatedAt" AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at
FROM entries
