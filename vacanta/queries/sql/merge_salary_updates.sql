WITH latest AS (
    SELECT * FROM staged_jobs
    WHERE external_id IS NOT NULL AND fingerprint IS NOT NULL AND source IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fingerprint ORDER BY run_date DESC, row_no DESC) = 1
), merged AS (
    SELECT fingerprint, coalesce(w.external_id, s.external_id) AS external_id,
           CASE WHEN job_id IS NULL THEN 'inserted'
                WHEN row_no IS NOT NULL AND (w.salary_from, w.salary_to, w.salary_currency)
                     IS DISTINCT FROM (s.salary_from, s.salary_to, s.salary_currency) THEN 'updated'
                ELSE 'kept' END AS outcome,
           CASE WHEN outcome = 'kept'
                THEN struct_pack(w.salary_from, w.salary_to, w.salary_currency,
                                 w.salary_usd_from, w.salary_usd_to, w.salary_usd_mid)
                ELSE struct_pack(s.salary_from, s.salary_to, s.salary_currency,
                                 s.salary_usd_from, s.salary_usd_to, s.salary_usd_mid)
                END AS salary,
           if(job_id IS NULL, s.collected_at, w.collected_at) AS collected_at
    FROM warehouse_jobs w FULL JOIN latest s USING (fingerprint)
)
SELECT fingerprint, external_id, unnest(salary), collected_at, outcome FROM merged
