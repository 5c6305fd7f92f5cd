-- The stored jobs with missing labels and locations shown as 'unknown'.
-- uses: job_facts
SELECT * REPLACE (coalesce(role_category, 'unknown') AS role_category,
                  coalesce(seniority, 'unknown') AS seniority,
                  coalesce(remote_type, 'unknown') AS remote_type,
                  coalesce(location, 'unknown') AS location)
FROM job_facts
