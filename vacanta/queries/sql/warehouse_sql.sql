SELECT source, coalesce(location, 'unknown') AS location, count(*) AS jobs,
       count(salary_usd_mid) AS with_salary, max(published_at) AS last_published_at
FROM warehouse_jobs
WHERE role_category IN ('Data Analyst', 'Data Engineer', 'ML Engineer')
  AND remote_type IN ('remote', 'hybrid')
  AND year(timezone('UTC', published_at)) = 2024
GROUP BY ALL
