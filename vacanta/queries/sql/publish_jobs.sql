-- batch: loaded_postings
-- uses: role_categories
WITH stages AS (
    SELECT 'imported' AS stage, role_category, external_id, collected_at FROM warehouse_jobs
    UNION ALL
    SELECT 'loaded', role_category, external_id, collected_at FROM batch
    UNION ALL
    SELECT 'reclassified', roles.role_category, external_id, collected_at
    FROM batch JOIN role_categories roles USING (seq)
)
SELECT stage, coalesce(role_category, 'unknown') AS role_category,
       count(*) AS jobs, count(*) AS job_ids, count(DISTINCT external_id) AS postings,
       max(collected_at) AS last_collected_at
FROM stages
GROUP BY ALL
