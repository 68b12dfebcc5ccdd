WITH s AS (
    SELECT *,
        CASE plan WHEN 'free' THEN 0 WHEN 'pro' THEN 1 WHEN 'pro_plus' THEN 2 ELSE -1 END AS plan_rank
    FROM stg_subscriptions
),
w AS (
    SELECT s.*,
        lag(status) OVER o AS prev_status,
        lag(plan_rank) OVER o AS prev_rank,
        row_number() OVER o AS rn
    FROM s
    WINDOW o AS (
        PARTITION BY user_id
        ORDER BY created_at ASC NULLS LAST, updated_at ASC NULLS LAST, subscription_id ASC NULLS LAST
    )
)
SELECT w.subscription_id, w.user_id, w.plan, w.billing_cycle, w.status, w.is_complimentary,
    w.current_period_end,
    CAST(CASE
        WHEN w.status = 'active' AND w.is_complimentary = FALSE THEN
            CASE WHEN w.billing_cycle = 'annual' THEN CAST(p.annual_price / 12 AS DECIMAL(18, 2))
                 ELSE p.monthly_price END
        ELSE 0
    END AS DECIMAL(18, 2)) AS mrr_amount,
    CASE
        WHEN w.rn = 1 THEN 'new'
        WHEN w.status IN ('canceled', 'expired') AND w.prev_status IS NOT NULL
            AND w.prev_status NOT IN ('canceled', 'expired') THEN 'churn'
        WHEN w.plan_rank > w.prev_rank THEN 'upgrade'
        WHEN w.plan_rank < w.prev_rank THEN 'downgrade'
        ELSE 'unchanged'
    END AS transition_type
FROM w
LEFT JOIN plan_pricing AS p ON p.plan = w.plan
