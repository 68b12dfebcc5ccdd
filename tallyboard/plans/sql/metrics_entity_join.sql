SELECT d.current_plan AS manager__current_plan,
    CAST(SUM(f.mrr_amount) AS DECIMAL(28, 2)) AS mrr,
    CAST(COUNT(*) FILTER (WHERE f.transition_type = 'churn') AS BIGINT) AS churn_count_metric
FROM fct_subscriptions AS f
LEFT JOIN dim_managers AS d ON d.manager_id = f.user_id
GROUP BY 1
