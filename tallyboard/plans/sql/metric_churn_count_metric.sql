SELECT CAST(COUNT(*) FILTER (WHERE transition_type = 'churn') AS BIGINT) AS churn_count_metric
FROM fct_subscriptions
