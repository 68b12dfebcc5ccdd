SELECT
    id AS usage_event_id,
    user_id,
    feature,
    CAST(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at
FROM usage_events
