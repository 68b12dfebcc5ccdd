SELECT
    id AS board_id,
    "managerId" AS manager_id,
    name,
    description,
    "inviteCode" AS invite_code,
    CAST("inviteCodeExpiresAt" AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS invite_code_expires_at,
    "reviewDate" AS review_date,
    CAST("createdAt" AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at,
    CAST("updatedAt" AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at
FROM boards
