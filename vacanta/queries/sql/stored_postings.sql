-- The stored jobs in the shape of raw postings, to be labelled again.
SELECT job_id AS seq, *, '' AS description FROM warehouse_jobs
