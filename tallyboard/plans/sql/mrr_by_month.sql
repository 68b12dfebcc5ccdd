SELECT CAST(date_trunc('month', current_period_end) AS DATE) AS metric_time__month,
    CAST(SUM(mrr_amount) AS DECIMAL(28, 2)) AS mrr
FROM fct_subscriptions
GROUP BY 1
