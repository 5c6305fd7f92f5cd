-- uses: posting_keys
WITH RECURSIVE names AS (
    SELECT DISTINCT external_id, duplicate_key FROM posting_keys WHERE is_named
), postings AS (
    SELECT external_id, min(run_date) AS run_date
    FROM posting_keys
    WHERE external_id IS NOT NULL
    GROUP BY external_id
), reachable(external_id, other_id) AS (
    SELECT external_id, external_id FROM postings
    UNION
    SELECT r.external_id, b.external_id
    FROM reachable r
    JOIN names a ON a.external_id = r.other_id
    JOIN names b ON b.duplicate_key = a.duplicate_key
)
SELECT external_id, group_id,
       count(*) OVER (PARTITION BY group_id) AS group_size,
       min(run_date) OVER (PARTITION BY group_id) AS first_run_date
FROM (SELECT external_id, min(other_id) AS group_id FROM reachable GROUP BY external_id)
JOIN postings USING (external_id)
