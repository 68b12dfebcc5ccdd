WITH later AS (
    SELECT id AS user_id, "orgName" AS org_name, "jobTitle" AS job_title,
           CAST("updatedAt" AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at
    FROM users_next
),
versions AS (
    SELECT user_id, org_name, job_title, updated_at FROM stg_users
    UNION ALL
    SELECT l.* FROM later l LEFT JOIN stg_users u USING (user_id)
    WHERE u.user_id IS NULL OR l.updated_at > u.updated_at
),
spans AS (
    SELECT *, lag(updated_at) OVER v AS before, lead(updated_at) OVER v AS until
    FROM versions
    WINDOW v AS (PARTITION BY user_id ORDER BY updated_at)
),
logged AS (SELECT DISTINCT entry_id, employee_id, created_at FROM stg_entries)
SELECT
    CAST(date_trunc('month', created_at) AS DATE) AS month,
    org_name,
    job_title,
    count(*) AS entries,
    count(DISTINCT employee_id) AS employees
FROM logged
LEFT JOIN spans
    ON user_id = employee_id
    AND (before IS NULL OR updated_at <= created_at)
    AND (until IS NULL OR created_at < until)
GROUP BY ALL
