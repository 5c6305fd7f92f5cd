-- batch: stored_postings
-- uses: role_categories, work_mode_and_seniority
SELECT job_id,
       batch.role_category AS old_role_category, roles.role_category AS new_role_category,
       batch.seniority AS old_seniority, labels.seniority AS new_seniority,
       batch.remote_type AS old_remote_type, labels.remote_type AS new_remote_type
FROM batch
JOIN role_categories roles USING (seq)
JOIN work_mode_and_seniority labels USING (seq)
WHERE old_role_category IS DISTINCT FROM new_role_category
   OR old_seniority IS DISTINCT FROM new_seniority
   OR old_remote_type IS DISTINCT FROM new_remote_type
