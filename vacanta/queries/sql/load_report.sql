-- uses: load_warehouse
SELECT run_date,
       count(*) AS staged_rows,
       bool_or(external_id IS NULL OR fingerprint IS NULL OR source IS NULL) AS rejected,
       (SELECT count(*) FROM load_warehouse WHERE loaded_on = run_date) AS inserted_rows
FROM staged_jobs
GROUP BY run_date
