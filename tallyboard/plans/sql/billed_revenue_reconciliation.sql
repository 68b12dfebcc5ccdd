WITH billed AS (
    SELECT subscription_id, SUM(
        CASE WHEN billing_cycle = 'annual' THEN CAST(CAST(amount AS DECIMAL(18, 2)) / 12 AS DECIMAL(18, 2))
             ELSE CAST(amount AS DECIMAL(18, 2)) END
    ) AS total
    FROM (SELECT DISTINCT * FROM payments)
    WHERE status = 'succeeded' AND CAST(period_start AS TIMESTAMPTZ) <= TIMESTAMPTZ '2027-01-01 00:00:00+00'
        AND CAST(period_end AS TIMESTAMPTZ) > TIMESTAMPTZ '2027-01-01 00:00:00+00'
    GROUP BY subscription_id
),
both_sides AS (
    SELECT subscription_id, mrr_amount, TRUE AS is_known,
        coalesce((SELECT total FROM billed AS b WHERE b.subscription_id = f.subscription_id), 0) AS total
    FROM fct_subscriptions AS f
    UNION ALL
    SELECT subscription_id, NULL, FALSE, total FROM billed
    WHERE subscription_id NOT IN (SELECT subscription_id FROM fct_subscriptions WHERE subscription_id IS NOT NULL)
)
SELECT subscription_id, mrr_amount, CAST(total AS DECIMAL(28, 2)) AS billed_mrr,
    CAST(total - mrr_amount AS DECIMAL(28, 2)) AS difference,
    CASE WHEN NOT is_known THEN 'unknown_subscription'
         WHEN mrr_amount IS NULL THEN 'unpriced'
         WHEN total = mrr_amount THEN 'matched'
         WHEN total = 0 THEN 'unbilled'
         WHEN mrr_amount = 0 THEN 'unexpected'
         WHEN total > mrr_amount THEN 'overbilled'
         ELSE 'underbilled' END AS result
FROM both_sides
