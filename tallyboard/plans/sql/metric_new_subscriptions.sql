SELECT CAST(COUNT(*) FILTER (WHERE transition_type = 'new') AS BIGINT) AS new_subscriptions
FROM fct_subscriptions
