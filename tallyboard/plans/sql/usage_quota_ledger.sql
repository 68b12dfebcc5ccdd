WITH events AS (SELECT DISTINCT usage_event_id, user_id, feature, created_at FROM stg_usage_events)
SELECT usage_event_id, user_id, feature, created_at, CAST(date_trunc('quarter', created_at) AS DATE) AS quarter,
    row_number() OVER (
        PARTITION BY user_id, feature, date_trunc('quarter', created_at) ORDER BY created_at, usage_event_id
    ) AS used_in_quarter,
    coalesce((
        SELECT plan FROM stg_subscriptions AS s WHERE s.user_id = e.user_id AND s.created_at <= e.created_at
        ORDER BY s.created_at DESC, s.updated_at DESC, s.subscription_id DESC LIMIT 1
    ), 'free') AS plan
FROM events AS e
