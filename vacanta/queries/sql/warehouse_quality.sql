WITH counts AS (
    SELECT count(*) AS total_jobs,
           (count(*) = 0)::BIGINT AS not_empty,
           count(*) FILTER ((remote_type IN ('remote', 'hybrid', 'on-site', 'unknown')) IS NOT TRUE)
               AS remote_type,
           count(*) FILTER ((seniority IN ('junior', 'mid', 'senior', 'unknown')) IS NOT TRUE)
               AS seniority,
           count(*) FILTER (
               (role_category IN ('Data Analyst', 'Data Engineer', 'ML Engineer', 'Other'))
               IS NOT TRUE
           ) AS role_category,
           count(*) FILTER (fingerprint <> sha256(
               external_id || '|' || coalesce(title, 'None') || '|' || coalesce(company, 'None')
           )[:16]) AS fingerprint,
           count(*) FILTER (skills IS NULL OR len(skills) <> list_unique(skills)) AS skills,
           count(*) FILTER (salary_from > salary_to) AS salary_order,
           count(*) FILTER (
               salary_usd_mid IS NULL AND coalesce(salary_usd_from, salary_usd_to) IS NOT NULL
           ) AS salary_mid,
           count(*) FILTER (published_at > collected_at) AS time_order
    FROM warehouse_jobs
)
SELECT check_name, violations, total_jobs, violations = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (total_jobs)) INTO NAME check_name VALUE violations)
