SELECT
    id AS support_request_id,
    "userId" AS user_id,
    type AS request_type,
    message,
    CAST("createdAt" AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at
FROM support_requests
