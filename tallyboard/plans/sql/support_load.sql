SELECT CAST(date_trunc('week', r.created_at) AS DATE) AS week, r.request_type,
    coalesce(s.is_paying, FALSE) AS is_paying, COUNT(*) AS requests
FROM stg_support_requests AS r
LEFT JOIN int_subscriptions_current AS s ON s.user_id = r.user_id
GROUP BY ALL
