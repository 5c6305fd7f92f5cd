SELECT source,
       count(*) AS jobs,
       count(*) FILTER (hours IS NULL) AS untimed_jobs,
       count(*) FILTER (hours < 0) AS early_jobs,
       quantile_cont(hours, 0.5) FILTER (hours >= 0) AS median_lag_hours,
       quantile_cont(hours, 0.95) FILTER (hours >= 0) AS p95_lag_hours,
       max(collected_at) AS last_collected_at,
       coalesce(
           last_collected_at < (SELECT max(collected_at) FROM warehouse_jobs) - INTERVAL 168 HOURS,
           true
       ) AS stale
FROM (
    SELECT *, (epoch_us(collected_at) - epoch_us(published_at)) / 3.6e9 AS hours
    FROM warehouse_jobs
)
GROUP BY source
