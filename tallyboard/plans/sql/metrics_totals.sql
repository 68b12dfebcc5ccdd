WITH m AS (
    SELECT COUNT(DISTINCT manager_id) AS total_managers,
        COUNT(*) FILTER (WHERE is_activated) AS active_managers,
        COUNT(*) FILTER (WHERE is_paying) AS paying_managers,
        SUM(team_size) AS total_team_size_metric
    FROM dim_managers
),
e AS (
    SELECT COUNT(*) FILTER (WHERE NOT is_self_entry) AS team_entries,
        COUNT(*) FILTER (WHERE NOT is_self_entry AND status = 'published') AS published_entries,
        COUNT(*) FILTER (WHERE is_first_entry AND status = 'published') AS feature_adoption
    FROM fct_entries
),
s AS (
    SELECT SUM(mrr_amount) AS mrr,
        COUNT(*) FILTER (WHERE transition_type = 'new') AS new_subscriptions,
        COUNT(*) FILTER (WHERE transition_type = 'churn') AS churn_count_metric
    FROM fct_subscriptions
)
SELECT CAST(m.total_managers AS BIGINT) AS total_managers,
    CAST(m.active_managers AS BIGINT) AS active_managers,
    CAST(m.paying_managers AS BIGINT) AS paying_managers,
    CAST(m.total_team_size_metric AS BIGINT) AS total_team_size_metric,
    CAST(m.total_team_size_metric AS DOUBLE) / NULLIF(m.total_managers, 0) AS avg_team_size,
    CAST(m.paying_managers AS DOUBLE) / NULLIF(m.total_managers, 0) AS conversion_rate,
    CAST(e.team_entries AS BIGINT) AS team_entries,
    CAST(e.published_entries AS BIGINT) AS published_entries,
    CAST(e.feature_adoption AS BIGINT) AS feature_adoption,
    CAST(e.team_entries AS DOUBLE) / NULLIF(m.total_managers, 0) AS entries_per_manager,
    CAST(e.published_entries AS DOUBLE) / NULLIF(m.total_managers, 0) AS team_adoption_rate,
    CAST(s.mrr AS DECIMAL(28, 2)) AS mrr,
    CAST(s.new_subscriptions AS BIGINT) AS new_subscriptions,
    CAST(s.churn_count_metric AS BIGINT) AS churn_count_metric,
    CAST(s.churn_count_metric AS DOUBLE) / NULLIF(s.new_subscriptions, 0) AS churn_rate
FROM m, e, s
