-- uses: recent_objects
SELECT count(*) AS total_jobs,
       count(*) FILTER (
           collected_at >= (SELECT max(collected_at) FROM warehouse_jobs) - INTERVAL 168 HOURS
       ) AS jobs_last_7d,
       max(collected_at) AS last_collected_at,
       coalesce(list(job_id ORDER BY collected_at DESC NULLS LAST, fingerprint)[:5], [])
           AS latest_job_ids,
       ARRAY(SELECT object_key FROM recent_objects WHERE prefix = 'raw' AND place <= 5
             ORDER BY place) AS raw_keys,
       ARRAY(SELECT object_key FROM recent_objects WHERE prefix = 'processed' AND place <= 5
             ORDER BY place) AS processed_keys,
       ARRAY(SELECT object_key FROM recent_objects WHERE prefix = 'reports' AND place <= 5
             ORDER BY place) AS report_keys,
       ARRAY(SELECT object_key FROM recent_objects WHERE prefix = 'logs' AND place <= 5
             ORDER BY place) AS log_keys,
       (count(*) = 0)::INT AS exit_status
FROM warehouse_jobs
