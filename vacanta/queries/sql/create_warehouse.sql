SELECT coalesce(strftime(timezone('UTC', published_at), '%Y-%m'), 'none') AS published_month,
       count(*) AS jobs,
       count(DISTINCT external_id) AS postings,
       count(DISTINCT source) AS sources,
       max(collected_at) AS last_collected_at
FROM warehouse_jobs
GROUP BY published_month
