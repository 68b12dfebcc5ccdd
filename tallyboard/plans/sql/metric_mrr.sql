SELECT CAST(SUM(mrr_amount) AS DECIMAL(28, 2)) AS mrr FROM fct_subscriptions
