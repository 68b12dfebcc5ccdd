SELECT status, CAST(COUNT(*) AS BIGINT) AS occurrences
FROM stg_subscriptions
WHERE status IS NOT NULL
  AND status NOT IN ('active', 'canceled', 'past_due', 'complimentary', 'expired')
GROUP BY status
