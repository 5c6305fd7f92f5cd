-- batch: replayed_postings
-- uses: transform_postings
SELECT archived_seq AS seq, t.* EXCLUDE (seq, run_date),
       fingerprint NOT IN (SELECT fingerprint FROM warehouse_jobs) AS inserted
FROM transform_postings t JOIN batch ON batch.seq = t.seq
