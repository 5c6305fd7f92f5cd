-- The earliest surviving row of each fingerprint that the warehouse lacks.
-- uses: transform_postings
SELECT * EXCLUDE (seq, description)
FROM transform_postings ANTI JOIN warehouse_jobs USING (fingerprint)
QUALIFY row_number() OVER (PARTITION BY fingerprint ORDER BY run_date, seq) = 1
