WITH pairs AS (
    SELECT n.month, n.amount AS now, coalesce(b.amount, 0) AS past
    FROM user_revenue AS n
    LEFT JOIN user_revenue AS b ON b.user_id = n.user_id AND b.month = n.month - INTERVAL 1 MONTH
    WHERE n.month >= DATE '2024-01-01'
)
SELECT CAST(m.month AS DATE) AS month,
    CAST(coalesce(SUM(past), 0) AS DECIMAL(28, 2)) AS opening_mrr,
    CAST(coalesce(SUM(now) FILTER (WHERE past = 0), 0) AS DECIMAL(28, 2)) AS new_mrr,
    CAST(coalesce(SUM(now - past) FILTER (WHERE past > 0 AND now > past), 0) AS DECIMAL(28, 2)) AS expansion_mrr,
    CAST(coalesce(SUM(past - now) FILTER (WHERE now > 0 AND now < past), 0) AS DECIMAL(28, 2)) AS contraction_mrr,
    CAST(coalesce(SUM(past) FILTER (WHERE now = 0), 0) AS DECIMAL(28, 2)) AS churned_mrr,
    CAST(coalesce(SUM(now), 0) AS DECIMAL(28, 2)) AS closing_mrr
FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) AS m(month)
LEFT JOIN pairs ON pairs.month = m.month
GROUP BY 1
