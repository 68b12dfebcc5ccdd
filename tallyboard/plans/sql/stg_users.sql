SELECT
    id AS user_id,
    "authUserId" AS auth_user_id,
    "fullName" AS full_name,
    email,
    role,
    "orgName" AS org_name,
    "jobTitle" AS job_title,
    "linkedinUrl" AS linkedin_profile_url,
    CAST(birthday AS DATE) AS birthday,
    CAST("createdAt" AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at,
    CAST("updatedAt" AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at
FROM users
