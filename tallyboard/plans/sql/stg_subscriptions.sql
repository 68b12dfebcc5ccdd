SELECT
    id AS subscription_id,
    user_id,
    dodo_customer_id,
    dodo_subscription_id,
    plan,
    billing_cycle,
    status,
    CAST(current_period_end AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS current_period_end,
    CAST(is_complimentary AS BOOLEAN) AS is_complimentary,
    CAST(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at,
    CAST(updated_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at
FROM subscriptions
