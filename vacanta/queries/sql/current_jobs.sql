SELECT external_id, job_id, fingerprint, title, company, salary_usd_mid, collected_at,
       count(*) OVER posting AS versions,
       min(collected_at) OVER posting AS first_collected_at
FROM warehouse_jobs
WINDOW posting AS (PARTITION BY external_id)
QUALIFY row_number() OVER (posting ORDER BY collected_at DESC NULLS LAST, job_id DESC) = 1
