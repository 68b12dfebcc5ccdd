SELECT CAST(m.month AS DATE) AS month, s.user_id, coalesce(f.mrr_amount, 0) AS amount
FROM generate_series(TIMESTAMP '2023-12-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) AS m(month)
JOIN stg_subscriptions AS s ON s.created_at < m.month + INTERVAL 1 MONTH
JOIN fct_subscriptions AS f ON f.subscription_id = s.subscription_id
QUALIFY row_number() OVER (
    PARTITION BY m.month, s.user_id ORDER BY s.created_at DESC, s.updated_at DESC, s.subscription_id DESC
) = 1
