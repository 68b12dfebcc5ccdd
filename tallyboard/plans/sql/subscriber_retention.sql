WITH payers AS (
    SELECT * FROM user_revenue WHERE month >= DATE '2024-01-01' AND amount > 0
),
cohorts AS (
    SELECT user_id, MIN(month) AS cohort_month FROM payers GROUP BY user_id
),
triangle AS (
    SELECT c.cohort_month, CAST(m.month AS DATE) AS month, COUNT(p.user_id) AS users,
        CAST(coalesce(SUM(p.amount), 0) AS DECIMAL(28, 2)) AS mrr, COUNT(*) AS cohort_users
    FROM cohorts AS c
    JOIN generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) AS m(month) ON m.month >= c.cohort_month
    LEFT JOIN payers AS p ON p.user_id = c.user_id AND p.month = m.month
    GROUP BY 1, 2
)
SELECT t.cohort_month, t.month, t.cohort_users, t.users AS retained_users, t.mrr AS retained_mrr,
    t.users / t.cohort_users AS user_retention, CAST(t.mrr AS DOUBLE) / CAST(f.mrr AS DOUBLE) AS revenue_retention
FROM triangle AS t JOIN triangle AS f ON f.cohort_month = t.cohort_month AND f.month = t.cohort_month
