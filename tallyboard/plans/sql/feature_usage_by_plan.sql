SELECT e.feature, COALESCE((SELECT s.current_plan FROM int_subscriptions_current AS s WHERE s.user_id = e.user_id), 'free') AS current_plan,
    COUNT(DISTINCT e.usage_event_id) AS events, COUNT(DISTINCT e.user_id) AS users
FROM stg_usage_events AS e
GROUP BY ALL
