WITH r AS (
    SELECT s.*, f.transition_type, s.status IN ('canceled', 'expired') AS is_lapsed,
        row_number() OVER (PARTITION BY s.user_id ORDER BY s.created_at, s.updated_at, s.subscription_id) AS place
    FROM stg_subscriptions AS s JOIN fct_subscriptions AS f ON f.subscription_id = s.subscription_id
),
firsts AS (
    SELECT * FROM r WHERE NOT EXISTS (
        SELECT 1 FROM r AS p
        WHERE p.user_id = r.user_id AND p.place = r.place - 1 AND p.plan = r.plan AND p.is_lapsed = r.is_lapsed
    )
),
ended AS (
    SELECT *, lead(created_at) OVER (PARTITION BY user_id ORDER BY place) AS ended_at FROM firsts
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY place) AS stage, plan, is_lapsed, transition_type,
    created_at AS started_at, ended_at,
    (epoch_us(coalesce(ended_at, TIMESTAMP '2027-01-01')) - epoch_us(created_at)) / 86400000000 AS duration_days
FROM ended
