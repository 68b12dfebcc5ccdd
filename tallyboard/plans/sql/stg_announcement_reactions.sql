SELECT
    id AS reaction_id,
    "announcementId" AS announcement_id,
    "userId" AS user_id,
    reaction,
    CAST("createdAt" AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at
FROM announcement_reactions
