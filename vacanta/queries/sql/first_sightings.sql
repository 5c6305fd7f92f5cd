-- Each posting's first row of each run.
SELECT * FROM raw_postings
WHERE external_id IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY external_id, run_date)
