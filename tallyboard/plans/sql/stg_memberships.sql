SELECT
    id AS membership_id,
    "boardId" AS board_id,
    "userId" AS user_id,
    CAST("joinedAt" AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS joined_at
FROM memberships
