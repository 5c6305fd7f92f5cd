WITH accepted AS (
    SELECT * FROM staged_jobs
    QUALIFY bool_and(external_id IS NOT NULL AND fingerprint IS NOT NULL AND source IS NOT NULL)
            OVER (PARTITION BY run_date)
)
SELECT * EXCLUDE (job_id, created_at), NULL::DATE AS loaded_on FROM warehouse_jobs
UNION ALL
SELECT * EXCLUDE (row_no, run_date, description) REPLACE (coalesce(skills, []) AS skills), run_date
FROM accepted ANTI JOIN warehouse_jobs USING (fingerprint)
QUALIFY row_number() OVER (PARTITION BY fingerprint ORDER BY run_date, row_no) = 1
