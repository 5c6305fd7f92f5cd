WITH dated AS (
    SELECT string_split(object_key, '/') AS parts, parts[1] AS stage,
           CASE WHEN stage = 'raw' AND len(parts) = 6 THEN array_to_string(parts[3:5], '-')
                WHEN stage = 'processed' AND len(parts) = 5 THEN array_to_string(parts[2:4], '-')
                WHEN stage = 'reports' AND len(parts) = 3 THEN parts[2] END AS written,
           try_cast(regexp_extract(written, '^\d{4}-\d\d-\d\d$') AS DATE) AS run_date
    FROM store_objects
    WHERE size_bytes > 0 AND NOT list_contains(parts, '')
), days AS (
    SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date
    FROM dated
)
SELECT run_date,
       count(*) FILTER (stage = 'raw') AS raw_objects,
       count(*) FILTER (stage = 'processed') AS processed_objects,
       count(*) FILTER (stage = 'reports') AS report_objects,
       CASE WHEN raw_objects = 0 THEN 'no_raw'
            WHEN processed_objects = 0 THEN 'needs_replay'
            WHEN report_objects = 0 THEN 'needs_report'
            ELSE 'complete' END AS state
FROM days LEFT JOIN dated USING (run_date)
GROUP BY run_date
