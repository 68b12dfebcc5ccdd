SELECT CAST(COUNT(*) FILTER (WHERE transition_type = 'churn') AS DOUBLE)
    / NULLIF(COUNT(*) FILTER (WHERE transition_type = 'new'), 0) AS churn_rate
FROM fct_subscriptions
