WITH ranked AS (
    SELECT s.*,
        row_number() OVER (
            PARTITION BY user_id
            ORDER BY CASE WHEN status = 'active' THEN 0 ELSE 1 END,
                current_period_end DESC NULLS LAST,
                updated_at DESC NULLS LAST,
                subscription_id ASC
        ) AS rn
    FROM stg_subscriptions AS s
)
SELECT r.user_id, r.subscription_id, r.plan AS current_plan, r.billing_cycle, r.status,
    r.is_complimentary, r.current_period_end,
    r.status = 'active' AS is_active,
    r.status = 'active' AND NOT r.is_complimentary AND r.plan IN ('pro', 'pro_plus') AS is_paying,
    CAST(CASE
        WHEN r.status = 'active' AND r.is_complimentary = FALSE THEN
            CASE WHEN r.billing_cycle = 'annual' THEN CAST(p.annual_price / 12 AS DECIMAL(18, 2))
                 ELSE p.monthly_price END
        ELSE 0
    END AS DECIMAL(18, 2)) AS mrr_amount
FROM ranked AS r
LEFT JOIN plan_pricing AS p ON p.plan = r.plan
WHERE r.rn = 1
